import random

import pytest
from pyspark.sql.functions import spark_partition_id

from contactloom.llm import substrings
from contactloom.llm.places import later_places
from contactloom.llm.substrings import difference_cover, remove_repeated_words
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    find_true_runs,
)


def brute_force(rows, window):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_mask = bytearray(len(words))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removed_mask[start : start + window] = b"\1" * window
        seen.update(ngrams)
        kept_text = b" ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ).decode()
        expected[doc_id] = len(words), kept_text, find_true_runs(removed_mask)
    return expected


def run_deduplication(docs_df, window):
    rows_by_id = collect_by_id(remove_repeated_words(docs_df, window))
    return {
        doc_id: (r.n_words, r.kept, list(map(tuple, r.removed)))
        for doc_id, r in rows_by_id.items()
    }


def test_difference_covers_are_complete_and_sparse():
    assert len(difference_cover(7)) == 3
    for period in range(1, 80):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 1.5 * period**0.5 + 1


def test_handles_edge_cases_and_minimum_length_match_at_every_alignment(spark):
    rows = make_edge_case_rows()
    for n in range(49):
        full_window = generate_text(f"run {n}", 13)
        below_window = generate_text(f"shorter {n}", 12)
        rows.append((100 + n, f"{'a ' * (n // 7)}{full_window} c {below_window}"))
        rows.append((200 + n, f"{'b ' * (n % 7)}{full_window} d {below_window}"))
    actual = run_deduplication(
        with_conflicting_columns(make_documents(spark, rows), "n_words"), 13
    )
    assert actual == brute_force(rows, 13)
    assert all(actual[200 + n][2] == [(n % 7, n % 7 + 13)] for n in range(49))


@pytest.mark.parametrize("window", [1, 9])
def test_matches_brute_force_on_small_vocabulary(spark, small_batches, window):
    rng = random.Random(window)
    words = ["interchangeable", "interchangeablE"]
    rows = [
        (n * 7 % 41, " ".join(rng.choices(words, k=rng.randrange(30))))
        for n in range(40)
    ]
    assert run_deduplication(make_documents(spark, rows), window) == brute_force(
        rows, window
    )


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text("twice", 20)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, "short"), (None, text)]
    actual = remove_repeated_words(make_documents(spark, rows)).collect()
    kept_texts = sorted((row.doc_id or 0, row.kept) for row in actual)
    assert kept_texts == [(0, text), (1, text), (1, text), (2, ""), (2, ""), (2, "")]


def test_anchor_extension_order_is_deterministic_for_task_retries(spark, monkeypatch):
    input_order = []

    def later_places_spy(docs_df, find_fn):
        input_order.extend(docs_df.select(spark_partition_id(), "doc_id").collect())
        return later_places(docs_df, find_fn)

    monkeypatch.setattr(substrings, "later_places", later_places_spy)
    rows = [(n * 7 % 41, generate_text("shared", 20)) for n in range(40)]
    hinted_df = make_documents(spark, rows).hint("shuffle_hash")
    assert run_deduplication(hinted_df, 13) == brute_force(rows, 13)
    assert len(input_order) == len(rows) and input_order == sorted(input_order)


def test_handles_empty_input(spark):
    assert run_deduplication(make_documents(spark, []), 13) == {}
