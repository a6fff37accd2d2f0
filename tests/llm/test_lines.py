from collections import defaultdict

import numpy as np
import pytest

from contactloom.llm.cuckoo import CuckooFilter, FilterFullError
from contactloom.llm.lines import LineIndex
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

FOOTER = "Subscribe to our newsletter for more stories like this"


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or doc_id == max(doc_ids)

    expected = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        expected[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return expected


def run_deduplication(index, docs):
    return {
        k: (r.n_lines, r.n_dropped, r.kept)
        for k, r in collect_by_id(index.deduplicate(docs)).items()
    }


def count_stored_tags(index):
    return sum(
        np.count_nonzero(np.frombuffer(r.slots, "<u2")) for r in index.filters.collect()
    )


def test_cuckoo_filter_supports_lookup_and_deletion():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 20_000))
    cuckoo = CuckooFilter(CuckooFilter.of(keys).to_bytes())
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).mean() < 0.001
    )
    cuckoo.delete(keys[1::2])
    assert not any(cuckoo.to_bytes())


def test_cuckoo_filter_relocates_tags_until_nearly_full():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 1_100)
    cuckoo = CuckooFilter(bytes(2 * 1_024))
    cuckoo.insert(keys[:950])
    assert cuckoo.contains(keys[:950]).all()
    with pytest.raises(FilterFullError):
        cuckoo.insert(keys[950:])


def test_handles_thresholds_edge_case_texts_and_extra_columns(spark, small_batches):
    infrequent_line = generate_text("four", 12)
    multibyte_line = "é" * 39
    rows = make_edge_case_rows()
    for n in range(6):
        variant = [FOOTER, f" {FOOTER.upper()}\t\r"][n % 2]
        lines = [
            variant,
            multibyte_line,
            multibyte_line + "éÉ"[n == 0],
            infrequent_line * (n < 4),
            infrequent_line * (n < 4),
            variant,
        ]
        rows.append((100 + n, "\n".join(lines)))
    rows += [(20 + n, FOOTER) for n in range(60)]
    docs = with_conflicting_columns(make_documents(spark, rows), "kept")
    index = LineIndex.build(docs)
    actual = run_deduplication(index, docs)
    assert actual == brute_force(rows)
    assert [actual[100 + n][1] for n in range(6)] == [2, 3, 3, 3, 3, 0]
    assert index.clean(docs).columns == docs.columns


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    initial_rows = [(n, f"{generate_text(n, 12)}\n{FOOTER}") for n in range(6)]
    menu = "\n".join(generate_text(f"menu {n}", 12) for n in range(30))
    new_rows = [(n, f"{menu}\n{FOOTER}") for n in range(5, 11)]
    docs = make_documents(spark, initial_rows)

    after_insert = LineIndex.build(docs, shards=1).insert(
        make_documents(spark, new_rows)
    )
    merged_rows = initial_rows[:5] + new_rows
    assert run_deduplication(
        after_insert, make_documents(spark, merged_rows)
    ) == brute_force(merged_rows)
    assert count_stored_tags(after_insert) == 31

    after_insert.save(str(tmp_path / "index"))
    loaded = LineIndex.load(spark, str(tmp_path / "index"))
    after_delete = loaded.delete(make_documents(spark, [*new_rows[2:], (99, None)]))
    assert run_deduplication(
        after_delete, make_documents(spark, merged_rows[:7])
    ) == brute_force(merged_rows[:7])
    assert count_stored_tags(after_delete) == 1
    rebuilt = LineIndex.build(make_documents(spark, merged_rows[:7]))
    assert sorted(after_delete.counts.collect()) == sorted(rebuilt.counts.collect())


def test_shard_count_grows_with_number_of_frequent_lines(spark):
    initial_rows = [(n, FOOTER) for n in range(5)]
    menu = "\n".join(generate_text(f"menu {n}", 12) for n in range(79))
    new_rows = [(n, menu) for n in range(5, 10)]
    initial_index = LineIndex.build(
        make_documents(spark, initial_rows), shards=1, lines_per_shard=20
    )
    after_insert = initial_index.insert(make_documents(spark, new_rows))
    assert (
        initial_index.rule.shards,
        after_insert.rule.shards,
        after_insert.filters.count(),
    ) == (1, 8, 8)
    assert count_stored_tags(after_insert) == 80
    assert run_deduplication(
        after_insert, make_documents(spark, initial_rows + new_rows)
    ) == brute_force(initial_rows + new_rows)
    assert (
        count_stored_tags(after_insert.delete(make_documents(spark, new_rows[:1]))) == 1
    )


def test_handles_duplicate_and_null_ids(spark):
    docs = make_documents(spark, [(n, FOOTER) for n in (1, 1, 2, 2, None, None)])
    actual = LineIndex.build(docs, min_documents=2).deduplicate(docs).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in actual)[::2] == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    assert count_stored_tags(LineIndex.build(docs, min_documents=3)) == 0


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert run_deduplication(LineIndex.build(docs), docs) == {}
