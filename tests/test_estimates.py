"""Tests that sketch estimates stay within their documented error bounds of the exact counts."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from contactloom.plans import estimates
from tests.folders import make_edge_case_tables, make_df


@pytest.fixture(scope="module", params=["empty", "awkward", "sample"])
def rows(request, data_root):
    if request.param == "empty":
        return []
    if request.param == "awkward":
        return make_edge_case_tables(seed=1)["staged_rows"]
    return pq.read_table(data_root / "sf0.1" / "staged_rows.parquet").to_pylist()


@pytest.fixture
def staged(spark, rows):
    return make_df(spark, "staged_rows", rows).repartition(4)


def get_non_empty_values(rows, field, fold):
    values = ((row[field] or "").strip(" ") for row in rows)
    return [value.lower() if fold else value for value in values if value]


def group_by_batch(rows):
    batches = defaultdict(list)
    for row in rows:
        batches[row["batch_no"]].append(row)
    return batches


def test_distinct_count_estimates_are_within_tolerance(rows, staged):
    actual = {
        row[:2]: row[2:] for row in estimates.estimate_distinct_counts(staged).collect()
    }
    for batch_no, batch in {None: rows, **group_by_batch(rows)}.items():
        for field in ("email", "company_name", "city", "department"):
            values = get_non_empty_values(batch, field, fold=field == "email")
            expected_distinct = pytest.approx(len(set(values)), rel=0.05, abs=2)
            assert actual.pop((batch_no, field)) == (len(values), expected_distinct)
    assert not actual


def test_frequent_value_estimates_are_within_tolerance(rows, staged):
    actual = estimates.find_frequent_values(staged).collect()
    for field in ("email", "phone1", "phone2", "company_name"):
        counts = Counter(get_non_empty_values(rows, field, fold=True))
        total = counts.total()
        reported = {row.field_value: row for row in actual if row.field_name == field}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.005 * total
            assert row[2:] == (pytest.approx(counts[value], abs=0.005 * total), total)


def test_batch_overlap_estimates_are_within_tolerance(rows, staged):
    emails_by_batch = {
        batch_no: set(get_non_empty_values(batch, "email", fold=True))
        for batch_no, batch in group_by_batch(rows).items()
    }
    actual = sorted(estimates.estimate_batch_overlaps(staged).collect())
    assert [row[:2] for row in actual] == list(combinations(sorted(emails_by_batch), 2))
    for a, b, union_size, intersection_size in actual:
        exact_sizes = len(emails_by_batch[a] | emails_by_batch[b]), len(
            emails_by_batch[a] & emails_by_batch[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact_sizes, abs=max(2, 0.05 * exact_sizes[0])
        )
        assert 0 <= intersection_size <= union_size
