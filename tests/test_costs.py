"""Tests for job shuffle and write volume relative to input size. All contact data is synthetic."""

import random

import pytest

from contactloom.jobs import ingest
from contactloom.jobs.publishing import copy_tables, publish_merge
from contactloom.matching import linkage
from contactloom.model import TABLES
from contactloom.operators import scratch
from contactloom.operators.constraints import ConstraintError, require_valid
from contactloom.plans.loads import prepare_load
from contactloom.plans.merge import Merge
from contactloom.plans.survivors import pick_survivors
from contactloom.sources import snapshots
from contactloom.sources.parquet_files import write_and_reopen
from tests.folders import make_contact, make_df, make_staged_row
from tests.stated import assert_same_rows


@pytest.fixture
def executed(spark, monkeypatch):
    """Record each DataFrame the test collects or writes as an (executed DataFrame, path) pair."""
    executions = []
    original_collect = type(spark.range(0)).collect

    def record_and_collect(df, path=""):
        executions.append((df, path))
        return original_collect(df)

    def record_and_write(df, path):
        record_and_collect(df, path)
        return write_and_reopen(df, path)

    monkeypatch.setattr(type(spark.range(0)), "collect", record_and_collect)
    for module in (scratch, snapshots):
        monkeypatch.setattr(module, "write_and_reopen", record_and_write)
    return executions


def _sum_shuffle_metric(executions, metric="shuffleRecordsWritten", into=""):
    """Sum a metric over all exchanges, or only those of writes whose path contains ``into``."""

    def sum_over_plan(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_over_plan(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_over_plan(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_over_plan(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    matching_dfs = (df for df, path in executions if into in path)
    return sum(
        sum_over_plan(df._jdf.queryExecution().executedPlan()) for df in matching_dfs
    )


def test_matching_deduplicates_without_shuffling_unused_columns(
    spark, stored, executed
):
    rows = [make_staged_row(n, email=None, city="x" * 100_000) for n in range(20)]
    rows += [
        rows[0],
        make_staged_row(20, email=None, city="AB"),
        make_staged_row(20, email=None, state="AB"),
    ]
    directory = stored(contacts=[make_contact(1)]).directory
    matches = linkage.match_rows(
        make_df(spark, "staged_rows", rows), directory
    ).collect()
    assert sorted(row.batch_no for row in matches) == [*range(21), 20]
    assert _sum_shuffle_metric(executed, "dataSize") < 100_000


def test_ledger_counts_written_rows_without_recomputing_merge(spark, stored, executed):
    snapshot = stored(contacts=[make_contact(1)], phones=[(1, "principal", "555-0100")])
    rows = [make_staged_row(1, email="c1@example.com", phone1="555-0101")]
    rows += [
        make_staged_row(n, email="new@example.com", phone1=f"555-010{n}")
        for n in (2, 3)
    ]
    ledger_df = ingest.read_ledger(
        ingest.resume_loads(snapshot, make_df(spark, "staged_rows", rows))
    )
    row_counts = ledger_df.select(
        "batch_no", "contact_rows", "address_rows", "phone_rows"
    ).collect()
    assert sorted(row_counts) == [(1, 1, 1, 1), (2, 2, 2, 2), (3, 2, 2, 2)]
    (entries_df,) = [
        df for df, output_path in executed if "/load_ledger/" in output_path
    ]
    assert not any("/survivors-" in path for path in entries_df.inputFiles())


def test_load_shuffles_rows_once_and_preaggregates_skewed_email(spark, executed):
    rows = [make_staged_row(email=f"c{n}@example.com") for n in range(2_000)]
    hot_key_variants = ["none@example.com", " None@example.com"]
    rows += [
        make_staged_row(email=hot_key_variants[n % 2], department=f"D{n % 3}")
        for n in range(11_000)
    ]
    staged_df = make_df(spark, "staged_rows", rows)
    survivors_df = prepare_load(staged_df).survivors
    assert 2_000 <= _sum_shuffle_metric(executed, into="/survivors-") < 3_000
    expected_df = pick_survivors(staged_df).select(*survivors_df.columns)
    assert_same_rows(survivors_df.collect(), expected_df.collect())


def _make_membership_tables(spark, contact_ids_df, member_ids_df):
    return {
        "contacts": contact_ids_df.toDF("contact_id"),
        "departments": spark.range(1).toDF("department_id"),
        "memberships": member_ids_df.selectExpr(
            "id AS contact_id", "0L AS department_id"
        ),
    }.get


def test_constraint_check_shuffles_far_fewer_records_than_ids(spark, executed):
    read_table = _make_membership_tables(
        spark, spark.range(64_000), spark.range(64_000)
    )
    assert require_valid(read_table, [TABLES["memberships"]]) == {"memberships": 64_000}
    assert 0 < _sum_shuffle_metric(executed) < 6_400


def test_constraint_check_distinguishes_adjacent_and_boundary_ids(spark):
    contact_ids = [-(2**63), -65, -64, -1, 0, 31, 63, 64, 2**63 - 1]
    member_ids = [*contact_ids, -2, 1, 32, 127, 2**63 - 2, -1, 63, 63]
    id_dfs = (
        spark.createDataFrame([(n,) for n in ids], "id long")
        for ids in (contact_ids, member_ids)
    )
    expected_error = (
        r"from contacts\(contact_id\): 5; repeated keys in memberships\(.*\): 2$"
    )
    with pytest.raises(ConstraintError, match=expected_error):
        require_valid(_make_membership_tables(spark, *id_dfs), [TABLES["memberships"]])


def test_large_merge_is_validated_without_materializing_keys(
    spark, stored, tmp_path, executed
):
    before = copy_tables(stored(contacts=[make_contact(1)]), str(tmp_path / "checked"))
    for row_count, materializes_keys in ((20_000, False), (1, True)):
        companies_df = spark.range(row_count).selectExpr(
            "string(id) AS company", "id AS step"
        )
        after = publish_merge(
            before, Merge(before.directory, {"companies": companies_df})
        )
        assert after.notes["row_counts"]["companies"] == 20_000
        assert any("/claimed-" in path for _, path in executed) == materializes_keys
        before = after
