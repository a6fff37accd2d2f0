import random
import re

import pytest

from contactloom.llm import queries
from contactloom.llm.licenses import LicenseTemplate, find_license_spans, scan_licenses
from tests.llm.corpora import (
    assert_native_plan,
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(text):
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first_pos,
        last_pos,
        sorted({label for _, label in matches}),
    )


def test_base_phrases_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        *" ".join(PHRASES).upper().split(),
        "cc_by-NC",
        "cc by nc",
        "cc by ncé",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, ", ".join(rng.choices(fragments, k=n))) for n in range(40)
    ]
    rows.append(
        (
            99,
            f"{generate_text(0, 30_000)} under the MİT license, Apache License, Version 2.0",
        )
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows), "score", "n_words")
    )
    assert_native_plan(scanned_df)
    actual = collect_by_id(scanned_df)
    assert {doc_id: tuple(row[-7:-2]) for doc_id, row in actual.items()} == {
        doc_id: brute_force(text) for doc_id, text in rows
    }
    assert all(
        r.labels == r.base_labels and r.score == bool(r.n_base) for r in actual.values()
    )


def test_merges_edited_notice_across_diagonals_and_rejects_scrambled_notice(spark):
    words = generate_text("notice", 40).split()
    edited = words[:10] + ["new", "words"] + words[10:25] + words[26:]
    scrambled = [
        word for i in range(0, 40, 8) for word in words[i + 4 : i + 8] + words[i:][:4]
    ]
    texts = [words, edited, scrambled, words[:15], words + words]
    docs = make_documents(
        spark, [(n, "see: " + " ".join(text)) for n, text in enumerate(texts)]
    )
    spans = find_license_spans(
        docs, [LicenseTemplate("own", " ".join(words))]
    ).collect()
    assert sorted((row.doc_id, row.start, row.end, row.score) for row in spans) == [
        (0, 1, 41, 1.0),
        (1, 1, 42, 39 / 41),
        (4, 1, 41, 1.0),
        (4, 41, 81, 1.0),
    ]


def test_scans_rows_with_duplicate_or_null_ids_independently(spark):
    rows = [
        (1, "the GNU General Public License"),
        (1, "the GNU General Public License"),
        (1, "the GNU Lesser General Public License"),
        (None, "CC BY-NC. All rights reserved."),
    ]
    actual = scan_licenses(make_documents(spark, rows)).collect()
    assert sorted((row.labels, row.n_base) for row in actual) == [
        (["all-rights-reserved", "cc-by-nc"], 1),
        (["gpl"], 0),
        (["gpl"], 0),
        (["lgpl"], 0),
    ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("mit", "MIT License")]
        )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    actual = collect_by_id(queries.license_scan(spark, sample_dir))
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        *stats, labels = brute_force(row.text)
        assert actual[row.doc_id][1:6] == (*stats, ",".join(labels))
