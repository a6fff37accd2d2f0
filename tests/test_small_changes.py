"""Test that incremental writes scale with the size of the change and are still fully validated."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from contactloom.jobs import ingest, writes
from contactloom.jobs.publishing import (
    get_validated_tables,
    compact,
    copy_tables,
    publish_merge,
)
from contactloom.model import TABLES
from contactloom.operators import scratch
from contactloom.operators.constraints import ConstraintError, require_valid
from contactloom.plans.merge import Merge
from contactloom.sources import snapshots
from contactloom.sources.inputs import read_input
from contactloom.sources.parquet_files import write_and_reopen
from tests import by_hand
from tests.folders import (
    make_edge_case_tables,
    make_contact,
    make_df,
    make_request,
    count_rows_written,
    make_staged_row,
)

NUM_UNTOUCHED_CONTACTS = 3_000


@pytest.fixture
def tables():
    """Return the edge-case tables plus many untouched contacts, the last with the highest ID."""
    tables = make_edge_case_tables(seed=8)
    untouched_ids = [*range(1_000, 1_000 + NUM_UNTOUCHED_CONTACTS), 2**36]
    tables["contacts"] += [make_contact(n) for n in untouched_ids]
    tables["addresses"] += [(n, 1, None, None) for n in untouched_ids]
    tables["phones"] += [(n, "fax", "555-0100") for n in untouched_ids]
    tables["memberships"] += [(n, 1) for n in untouched_ids] + [(2**36, 1)]
    return tables


@pytest.fixture
def written_plans(monkeypatch):
    """Capture every DataFrame that jobs write during the test."""
    written_dfs = []

    def capture_write(df, folder):
        written_dfs.append(df)
        return write_and_reopen(df, folder)

    for module in (scratch, snapshots):
        monkeypatch.setattr(module, "write_and_reopen", capture_write)
    return written_dfs


def _make_phone_writes(spark, *emails):
    rows = [(email, "fax", "555-0199", 1) for email in emails]
    schema = "email string, kind string, number string, step long"
    return {"phones": spark.createDataFrame(rows, schema)}


def _count_shuffled_rows(plan):
    """Return the total shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        _count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_loads_scan_input_twice_and_write_only_changed_rows(
    spark, stored, tables, written_plans, settings
):
    initial = stored(**tables)
    result = ingest.load_staged(
        initial, read_input(spark, initial.folder, "staged_rows")
    )
    assert sum("staged_rows" in str(df.inputFiles()) for df in written_plans) == 2
    expected = by_hand.simulate_loads(tables)
    assert by_hand.collect_snapshot(result) == expected
    assert result.notes["row_counts"] == {
        name: len(table) for name, table in expected.items()
    }
    inserted_df = result.written["contacts"].filter("added_in IS NOT NULL")
    assert min(row.contact_id for row in inserted_df.collect()) == 2**36 + 1

    single_row_batch = [
        make_staged_row(
            email="c1000@example.com", phone1="555-0101", department="Audit"
        )
    ]
    result = ingest.load_staged(result, make_df(spark, "staged_rows", single_row_batch))
    assert count_rows_written(result) == 5
    patched_tables = {
        name for name in TABLES if result.parts[name][-1].endswith("-patch")
    }
    assert patched_tables == {"contacts", "addresses", "phones"}

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    compacted = compact(result)
    assert by_hand.collect_snapshot(compacted) == by_hand.collect_snapshot(result)
    files = (
        path.removeprefix("file://")
        for path in compacted.table("contacts").inputFiles()
    )
    emails_by_file = sorted(pq.read_table(path)["email"].to_pylist() for path in files)
    assert len(emails_by_file) > 1 and all(
        max(a) < min(b) for a, b in pairwise(emails_by_file)
    )


def test_small_request_log_does_not_shuffle_stored_tables(
    spark, stored, tables, written_plans, tmp_path
):
    initial = copy_tables(stored(**tables), str(tmp_path / "checked"))
    written_plans.clear()
    requests_df = make_df(spark, "api_requests", tables["api_requests"])
    result = writes.apply_requests(initial, requests_df).snapshot
    for df in written_plans:
        df.collect()
    plans = (df._jdf.queryExecution().executedPlan() for df in written_plans)
    assert 0 < sum(map(_count_shuffled_rows, plans)) < NUM_UNTOUCHED_CONTACTS
    assert by_hand.collect_snapshot(result) == by_hand.simulate_requests(tables)[0]


@pytest.mark.parametrize("contacts", [10, 500_001])
def test_foreign_key_violation_in_unchanged_rows_fails_at_any_table_size(
    spark, blank, contacts
):
    template_df = make_df(spark, "contacts", [make_contact(0)]).drop(
        "contact_id", "email", "company_id"
    )
    contacts_df = template_df.selectExpr(
        "*", f"explode(sequence(1L, {contacts})) AS contact_id"
    ).selectExpr(
        "*",
        "string(contact_id) AS email",
        "IF(contact_id = 3, 99L, NULL) AS company_id",
    )
    invalid_snapshot = blank.write({"contacts": contacts_df}).publish()
    body = {"first_name": "Ada", "last_name": "Oak", "email": "ada@example.com"}
    requests_df = make_df(
        spark, "api_requests", [make_request(1, "post_contact", body)]
    )
    with pytest.raises(ConstraintError, match="missing from companies"):
        ingest.load_tables(
            invalid_snapshot,
            make_df(spark, "staged_rows", [make_staged_row()]),
            ["contacts"],
        )
    with pytest.raises(ConstraintError, match="missing from companies"):
        writes.apply_requests(invalid_snapshot, requests_df, ["post_contact"])


def test_written_rows_are_checked_against_previously_validated_tables(
    spark, stored, tmp_path
):
    initial = copy_tables(stored(contacts=[make_contact(1)]), str(tmp_path / "checked"))
    assert get_validated_tables(initial) == set(TABLES)
    with pytest.raises(ConstraintError, match="phones.contact_id is required"):
        publish_merge(
            initial,
            Merge(initial.directory, _make_phone_writes(spark, "nobody@example.com")),
        )

    conflicting_df = make_df(
        spark, "contacts", [make_contact(2, email="c1@example.com", company_id=7)]
    )
    draft = initial.write(appended={"contacts": conflicting_df})
    with pytest.raises(
        ConstraintError, match=r"from companies.*keys in contacts\(email\)"
    ):
        require_valid(draft.directory.read, [TABLES["contacts"]], written=draft.written)


def test_merge_uses_skew_join_for_hot_email(spark, stored, settings, many_partitions):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    memberships_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "concat('c', IF(id % 4 > 0, 0, id), '@example.com') AS email_key",
        "string(id % 50) AS department",
        "id AS step",
    )
    changes = {
        "departments": memberships_df.drop("email_key"),
        "memberships": memberships_df,
    }
    inserted_df = Merge(stored(contacts=[make_contact(0)]).directory, changes).changed(
        "memberships"
    )
    assert len(inserted_df.collect()) == 50
    assert "skew=true" in inserted_df._jdf.queryExecution().executedPlan().toString()
