"""Tests for constraint validation, snapshot publishing and deletions."""

import json

import pytest

from contactloom.jobs import ingest
from contactloom.jobs.publishing import compact, copy_tables
from contactloom.model import TABLES
from contactloom.operators.constraints import ConstraintError, require_valid
from contactloom.operators.upsert import DELETED, build_tombstones
from contactloom.sources import snapshots
from contactloom.sources.snapshots import Patch, open_tables
from tests.folders import make_contact, make_df, make_staged_row

CORRUPT_TABLES = {
    "states": [
        (1, "OR", "Oregon"),
        (2, "OR", ""),
        (3, "O1", None),
        (4, "nv", "Nevada"),
    ],
    "cities": [
        (1, "Salem", 1),
        (2, "Salem", 1),
        (3, "Salem", 9),
        (4, None, 1),
        (5, None, 1),
    ],
    "companies": [(1, "Acme"), (1, "Acme"), (None, "Birch")],
    "contacts": [
        make_contact(1, company_id=7, department_id=7),
        make_contact(2, last_name=None),
    ],
    "phones": [(1, "fax", "1"), (1, "fax", "2"), (1, "Fax", "3"), (8, "fax", None)],
}


def test_constraint_check_reports_every_violation_type(stored):
    with pytest.raises(ConstraintError) as exc_info:
        require_valid(stored(**CORRUPT_TABLES).directory.read, [TABLES["phones"]])
    assert str(exc_info.value).split("; ") == [
        "broken rule: phones.number is required",
        "referenced keys missing from contacts(contact_id): 1",
        "repeated keys in phones(contact_id, kind): 1",
    ]


def test_load_publishes_nothing_on_constraint_violation(spark, stored):
    before = stored(contacts=[make_contact(1, company_id=7)])
    with pytest.raises(ConstraintError):
        ingest.load_staged(before, make_df(spark, "staged_rows", [make_staged_row()]))
    after = open_tables(spark, before.folder)
    assert (after.version, after.table("contacts").count()) == (0, 1)


def test_written_tables_are_invisible_until_published(spark, blank):
    unpublished = blank.publish().write({"numbers": spark.range(3)})
    with pytest.raises(FileNotFoundError):
        open_tables(spark, blank.folder).table("numbers")
    unpublished.publish()
    assert open_tables(spark, blank.folder).table("numbers").count() == 3


def test_second_concurrent_writer_fails_to_publish(spark, blank):
    blank.noting(writer="first").publish()
    with pytest.raises(FileExistsError):
        blank.noting(writer="second").publish()
    assert open_tables(spark, blank.folder).notes == {"writer": "first"}


def test_opens_latest_version_and_supports_time_travel(spark, blank):
    snapshot = blank
    for version in range(1, 20):
        snapshot = snapshot.noting(n=version).publish()
        assert open_tables(spark, blank.folder).notes == {"n": version}
    assert open_tables(spark, blank.folder, version=7).notes == {"n": 7}


def test_appends_accumulate_until_compaction_and_cleanup_skips_other_runs(
    spark, blank, tmp_path, monkeypatch
):
    snapshot = blank.write({"numbers": spark.range(1)}).publish()
    (other_run_part,) = snapshot.parts["numbers"]
    monkeypatch.setattr(snapshots, "_written_here", set())
    for n in range(1, 35):
        snapshot = snapshot.write(
            appended={"numbers": spark.range(n, n + 1, 1, 1)}
        ).publish()
    assert len(snapshot.parts["numbers"]) == 35

    snapshot = compact(snapshot).retire(1)
    assert sorted(row.id for row in snapshot.table("numbers").collect()) == list(
        range(35)
    )
    parts_on_disk = {
        f"numbers/{path.name}" for path in (tmp_path / "tables" / "numbers").iterdir()
    }
    assert parts_on_disk == {other_run_part, *snapshot.parts["numbers"]}
    assert len(parts_on_disk) == 2


def test_later_patches_update_delete_and_reinsert_keys(spark, blank):
    def publish_patch(snapshot, *rows):
        rows = spark.createDataFrame(
            rows, f"company_id long, name string, {DELETED} boolean"
        )
        return snapshot.write(
            patches={"companies": Patch(rows, ["company_id"])}
        ).publish()

    first = publish_patch(
        blank, (1, "a", None), (2, "b", False), (3, "c", None), (4, "d", None)
    )
    second = publish_patch(
        first, (1, "A", None), (2, None, True), (3, None, True), (9, None, True)
    )
    publish_patch(second, (3, "C", None))
    expected = [(1, "A"), (3, "C"), (4, "d")]
    reopened = open_tables(spark, blank.folder)
    assert sorted(reopened.table("companies").collect()) == expected
    assert sorted(compact(reopened).table("companies").collect()) == expected
    assert first.table("companies").count() == 4


def test_tombstones_do_not_apply_to_later_appends(spark, blank):
    companies_df = make_df(spark, "companies", [(1, "a"), (2, "b"), (3, "c")])
    delete_patch = Patch(
        build_tombstones(companies_df.filter("name > 'a'"), ["company_id"]),
        ["company_id"],
    )
    patched = blank.write({"companies": companies_df}).write(
        patches={"companies": delete_patch}
    )
    after = patched.write(appended={"companies": companies_df.filter("name = 'c'")})
    assert sorted(after.table("companies").collect()) == [(1, "a"), (3, "c")]


def test_raises_on_missing_source_or_existing_destination(spark, blank, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "misspelt"))
    with pytest.raises(FileExistsError):
        copy_tables(blank, str(tmp_path))
