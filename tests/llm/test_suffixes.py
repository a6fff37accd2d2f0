import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contactloom.llm import queries
from contactloom.llm.suffixes import remove_repeated_bytes, find_tied_suffixes
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    find_true_runs,
)


def brute_force(rows, depth):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if data[start : start + depth] in seen:
                removed_mask[start : start + depth] = b"\1" * depth
            seen.add(data[start : start + depth])
        expected[doc_id] = bytes(
            b for b, is_removed in zip(data, removed_mask) if not is_removed
        ), find_true_runs(removed_mask)
    return expected


def run_deduplication(docs_df, depth):
    rows_by_id = collect_by_id(remove_repeated_bytes(docs_df, depth))
    return {
        doc_id: (bytes(row.kept), list(map(tuple, row.removed)))
        for doc_id, row in rows_by_id.items()
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab"])),
    st.integers(1, 20),
)
def test_radix_sort_returns_only_duplicate_windows_in_sorted_order(chunks, depth):
    data = b"".join(chunks)
    starts = np.arange(max(len(data) - depth + 1, 0))
    tied_starts, is_group_start = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    starts_by_window = defaultdict(set)
    for start in starts.tolist():
        starts_by_window[data[start : start + depth]].add(start)
    groups = [
        set(group.tolist())
        for group in np.split(tied_starts, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [
        starts_by_window[window]
        for window in sorted(starts_by_window)
        if len(starts_by_window[window]) > 1
    ]


def test_handles_edge_cases_and_extra_columns(spark):
    shared_text = generate_text("limit", 40, "abcdefg")
    rows = [
        *make_edge_case_rows(),
        (50, shared_text),
        (51, f"#{shared_text[:99]}#"),
        (52, f"%{shared_text[7:107]}%"),
    ]
    actual = run_deduplication(
        with_conflicting_columns(make_documents(spark, rows), "kept"), 100
    )
    assert actual == brute_force(rows, 100)
    assert (actual[51][1], actual[52][1]) == ([], [(1, 101)])


@pytest.mark.parametrize("depth", [1, 13])
def test_matches_brute_force_on_small_alphabet(spark, small_batches, depth):
    rng = random.Random(depth)
    rows = [
        (n * 7 % 61, "".join(rng.choices("abé", k=rng.randrange(200))))
        for n in range(60)
    ]
    assert run_deduplication(make_documents(spark, rows), depth) == brute_force(
        rows, depth
    )


def test_handles_boilerplate_line_with_varying_context(spark):
    boilerplate = generate_text("footer", 30)[:90]
    rows = [
        (n, f"{generate_text(n % 400, 6)}{boilerplate}{generate_text(n % 300, 6)}")
        for n in range(900)
    ]
    assert run_deduplication(make_documents(spark, rows), 100) == brute_force(rows, 100)


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text("twice", 60)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, "short"), (None, text)]
    actual = remove_repeated_bytes(make_documents(spark, rows)).collect()
    kept_texts = sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in actual)
    assert kept_texts == [(0, text), (1, text), (1, text), (2, ""), (2, ""), (2, "")]


def test_handles_empty_input(spark):
    assert run_deduplication(make_documents(spark, []), 100) == {}


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {}
    for doc_id, (kept_bytes, removed_spans) in brute_force(rows, 100).items():
        removed_count = sum(end - start for start, end in removed_spans)
        expected[doc_id] = (
            doc_id,
            len(kept_bytes) + removed_count,
            removed_count,
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
    assert collect_by_id(queries.suffix_array_dedup(spark, data_dir)) == expected
