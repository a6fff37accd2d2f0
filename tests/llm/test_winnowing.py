import pytest
from pyspark.sql.functions import col

from contactloom.llm.winnowing import (
    find_repeated_fingerprints,
    fingerprint_documents,
    distinct_hashes,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpora import (
    assert_native_plan,
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 7)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    docs_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()), "marks"
    )
    fingerprints_df = fingerprint_documents(docs_df, k, window).withColumn(
        "all", winnow(col("text"), k, 1)
    )
    assert_native_plan(fingerprints_df)
    hash_by_kgram = {}
    for row in collect_by_id(fingerprints_df).values():
        words, hashes = (row.text or "").lower().encode().split(), [
            fp.hash for fp in row.all
        ]
        assert len(hashes) == max(len(words) - k + 1, bool(words))
        for pos, hash_value in enumerate(hashes):
            assert (
                hash_by_kgram.setdefault(tuple(words[pos : pos + k]), hash_value)
                == hash_value
            )
        expected_positions = {
            min(
                range(len(hashes))[start : start + window],
                key=lambda pos: (hashes[pos] >> 31, -pos),
            )
            for start in range(max(len(hashes) - window + 1, bool(hashes)))
        }
        assert row.marks == [(pos, hashes[pos]) for pos in sorted(expected_positions)]
    assert len(set(hash_by_kgram.values())) == len(hash_by_kgram)


def test_eight_word_overlap_always_shares_fingerprint_at_correct_offset(spark):
    rows = [(None, generate_text("run 0", 8))]
    for n in range(60):
        shared_text = generate_text(f"run {n}", 8)
        rows.append(
            (
                n,
                f"{generate_text(f'a {n}', n)} {shared_text} {generate_text(f'b {n}', n % 3)}",
            )
        )
        rows += [
            (
                100 + n,
                f"{generate_text(f'c {n}', n % 7)} {shared_text} {generate_text(f'd {n}', n % 5)}",
            )
        ] * 2
    matches = find_repeated_fingerprints(make_documents(spark, rows)).collect()
    offsets = {(r.doc_id, r.source_id, r.source_position - r.position) for r in matches}
    assert offsets == {(100 + n, n, n - n % 7) for n in range(60)}
    assert len(set(matches)) == len(matches)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text("text", 900)
    other_text = generate_text("other", 900)
    half_shared_text = text[: len(text) // 2] + other_text[len(other_text) // 2 :]
    pairs = [
        (text, text.upper()),
        (text, half_shared_text),
        (text, other_text),
        (None, " "),
        ("", "word"),
    ]
    docs_df = make_documents(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "other"
    )
    hash_sets = (distinct_hashes(winnow(col(name))) for name in ("text", "other"))
    similarities = [
        row[1]
        for row in sorted(
            docs_df.select("doc_id", jaccard_similarity(*hash_sets)).collect()
        )
    ]
    assert similarities == [1.0, pytest.approx(1 / 3, abs=0.05), 0.0, 1.0, 0.0]


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
