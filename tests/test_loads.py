"""Tests for loading staged batches and CSV files. All contact data is fictional."""

import itertools

import pytest

from contactloom.jobs import ingest
from contactloom.model import FLAT_FIELDS, TABLES
from contactloom.plans.history import diff_tables
from contactloom.plans.survivors import pick_survivors
from contactloom.sources.csv_files import scan_uploads
from contactloom.sources.snapshots import open_tables
from tests import by_hand
from tests.folders import HEADER, make_edge_case_tables, day, make_df, make_staged_row

FIRST_CSV = f"""{HEADER}
Ada,Oak,"Acme, Ltd",1 Elm Rd,Salem,or,97301,555-0101,555-0102,ada@example.com,Sales
,Oak,Loser Co,2 Elm Rd,Reno,NV,89501,555-0103,,ADA@example.com,Audit
Ada,Oak,"",3 Elm Rd,Salem,OR,97301,,, ada@example.com ,Sales
Bo,Fir,Birch Inc,4 Elm Rd,Salem,MA,01970,555-0104,,bo@example.com,Sales
Bo,Fir,,5 Elm Rd,Salem,MA,1970,555-0105,,Bo@example.com,Audit
Cy,Ash,Birch Inc,"",Austin,Texas,73301,555-0106,,cy@example.com,Legal
Cy,Ash,Birch Inc,7 Elm Rd,Austin,Texas,73301," ",555-0107,cy@example.com,Legal
Di,Yew,Birch Inc,8 Elm Rd,Boise,ID,83702,555-0108,,di@example.com,
Di,Yew,Birch Inc,8 Elm Rd,Boise,ID,83702,555-0108,,di@example.com,
Di,Yew,,,,ZZ,,,,di@example.com,Legal
Ed,Box,Ghost Co,9 Elm Rd,Provo,UT,84601,555-0109,,,Orphan
"",Elm,,,,,,,,not-an-email,""
Fay,Elm,Null Co,,,,,,,not-an-email,
Gus,Ivy,"The ""G"" Co",10 Elm Rd,Salem,OR,97302,555-0110,,gus@example.com,Sales
Gil,Ivy,"The ""G"" Co",11 Elm Rd,Salem,OR,97302,555-0111,,gus@example.com,Sales
"""
SECOND_CSV = f"""{HEADER}
Ada,Pine,,,,,,,555-0202,ada@example.com,Legal
Bo,Fir,Birch Inc,4 Elm Rd,Salem,MA,01970,555-0204,,bo@example.com,Legal
"""
MISSING_NAME_CSV = (
    f"{HEADER}\n,Nameless,New Co,12 Elm Rd,Dover,DE,19901,,,new@example.com,Support\n"
)


@pytest.fixture
def load_text(tmp_path):
    paths = (tmp_path / f"list{n}.csv" for n in itertools.count())

    def load(snapshot, text, mode=ingest.Mode.UPSERT):
        path = next(paths)
        path.write_text(text)
        return ingest.load_csv(snapshot, str(path), mode)

    return load


def get_row_counts(snapshot):
    return [snapshot.notes["row_counts"][name] for name in TABLES]


def ids(snapshot):
    return dict(snapshot.table("contacts").select("email", "contact_id").collect())


def test_sequential_csv_loads_upsert_and_replace(blank, load_text):
    first = load_text(blank, FIRST_CSV)
    tables = by_hand.collect_snapshot(first)
    assert get_row_counts(first) == [3, 2, 3, 4, 6, 6, 5, 7]
    assert first.notes["last_load"]["staged_rows"] == 15
    assert {email: row[:4] for email, row in tables["contacts"].items()} == {
        "ada@example.com": ("Ada", "Oak", "Acme, Ltd", "Sales"),
        "Bo@example.com": ("Bo", "Fir", None, "Audit"),
        "cy@example.com": ("Cy", "Ash", "Birch Inc", "Legal"),
        "di@example.com": ("Di", "Yew", None, "Legal"),
        "not-an-email": ("", "Elm", None, None),
        "gus@example.com": ("Gil", "Ivy", 'The "G" Co', "Sales"),
    }
    assert tables["addresses"]["cy@example.com"] == ("7 Elm Rd", "73301", None)
    assert tables["states"] == {"OR": "OR", "MA": "MA", "ZZ": "ZZ"}
    top_duplicate = first.table("load_duplicates").filter("place = 1").first()
    assert (top_duplicate.email, top_duplicate.row_count) == ("di@example.com", 3)

    second = load_text(first, SECOND_CSV)
    tables = by_hand.collect_snapshot(second)
    assert get_row_counts(second) == [3, 2, 3, 4, 7, 7, 6, 10]
    assert ids(second) == {**ids(first), "bo@example.com": 7}
    assert tables["addresses"]["ada@example.com"] == (None, None, None)
    assert tables["phones"]["ada@example.com", "principal"] == "555-0101"
    assert tables["phones"]["ada@example.com", "alterno"] == "555-0202"
    assert {("Bo@example.com", "Legal"), ("bo@example.com", "Legal")} <= tables[
        "memberships"
    ]

    third = load_text(second, MISSING_NAME_CSV, ingest.Mode.REPLACE)
    assert by_hand.collect_snapshot(third) == tables
    verdicts = dict(
        third.table("file_verdicts").select("file_name", "verdict").collect()
    )
    assert verdicts == {"list0.csv": "ok", "list1.csv": "ok", "list2.csv": "null_name"}

    assert get_row_counts(load_text(third, SECOND_CSV, ingest.Mode.REPLACE)) == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]


def test_replace_mode_reports_every_batch_and_truncates_on_header_only_csv(
    spark, blank, load_text
):
    rows = [
        make_staged_row(1),
        make_staged_row(2, last_name=None),
        make_staged_row(3, email="bo"),
        make_staged_row(4, last_name=None),
    ]
    replaced = ingest.load_staged(
        blank, make_df(spark, "staged_rows", rows), ingest.Mode.REPLACE
    )
    assert ids(replaced) == {"bo": 1}
    statuses = [row.status for row in sorted(replaced.table("load_report").collect())]
    assert statuses == ["loaded", "refused"] * 2
    assert list(replaced.notes["last_load"].values()) == [4, 2, 3, "null_name"]
    assert not any(get_row_counts(load_text(replaced, HEADER, ingest.Mode.REPLACE)))


def test_survivors_do_not_depend_on_order_or_partitioning(spark, many_partitions):
    rows = make_edge_case_tables(seed=2)["staged_rows"]
    expected = by_hand.survivors(rows)
    for staged_df in (
        make_df(spark, "staged_rows", rows[::step]).repartition(5) for step in (1, -1)
    ):
        survivors = [
            row.asDict() for row in pick_survivors(staged_df, within=[]).collect()
        ]
        assert {row.pop("email_key"): row for row in survivors} == expected


@pytest.mark.parametrize("seed", [3, 4])
def test_bulk_batch_load_matches_sequential_loads(spark, stored, many_partitions, seed):
    tables = make_edge_case_tables(seed)
    result = ingest.load_staged(
        stored(**tables), make_df(spark, "staged_rows", tables["staged_rows"])
    )
    assert by_hand.collect_snapshot(result) == by_hand.simulate_loads(tables)
    rejected_df = result.table("load_report").filter("status = 'refused'")
    assert [row.batch_no for row in rejected_df.collect()] == [3]


def test_bulk_file_load_matches_sequential_loads(spark, stored):
    tables = make_edge_case_tables(seed=5)
    reference = by_hand.ReferenceDirectory(tables)
    for _, _, received_at, text in tables["upload_files"]:
        if not isinstance(records := by_hand.parse_csv(text), str):
            reference.load(
                [dict(zip(FLAT_FIELDS, record)) for record in records], received_at
            )
    scan = scan_uploads(make_df(spark, "upload_files", tables["upload_files"]))
    assert (
        by_hand.collect_snapshot(ingest.load_scan(stored(**tables), scan))
        == reference.tables
    )


def test_interrupted_load_resumes_without_loss_or_duplicates(spark, stored):
    tables = make_edge_case_tables(seed=6)
    initial = stored(**tables)
    staged_df = make_df(spark, "staged_rows", tables["staged_rows"])
    version_counter = itertools.count(1)

    def fail_in_second_version(table):
        if table == "phones" and next(version_counter) == 2:
            raise OSError("disk full")

    with pytest.raises(OSError):
        ingest.resume_loads(initial, staged_df, 2, fail_in_second_version)
    interrupted = open_tables(spark, initial.folder)
    committed_rows = [row for row in tables["staged_rows"] if row["batch_no"] <= 2]
    assert by_hand.collect_snapshot(interrupted) == by_hand.simulate_loads(
        {**tables, "staged_rows": committed_rows}
    )

    resumed = ingest.resume_loads(interrupted, staged_df)
    assert by_hand.collect_snapshot(resumed) == by_hand.simulate_loads(tables)
    assert ids(interrupted).items() <= ids(resumed).items()
    ledger = ingest.read_ledger(resumed).orderBy("batch_no").collect()
    assert [row.batch_no for row in ledger] == [1, 2, 3, 7, 8]
    assert list(ledger[-1][2:]) == get_row_counts(resumed)
    assert ingest.resume_loads(resumed, staged_df).version == resumed.version


def test_repeated_load_changes_only_updated_at(spark, blank):
    def load(snapshot, batch_no):
        row = make_staged_row(
            batch_no, city="Salem", state="OR", phone1="1", department="Sales"
        )
        return ingest.load_staged(snapshot, make_df(spark, "staged_rows", [row]))

    loaded = load(blank, 1)
    inserts = diff_tables(blank.directory, loaded.directory).collect()
    assert {row[:3] for row in inserts} == {
        (t, "insert", None) for t in TABLES if t != "companies"
    }
    deletes = diff_tables(loaded.directory, blank.directory).collect()
    assert {row[1:] for row in deletes} == {
        ("delete", row.new_row, None) for row in inserts
    }

    (change,) = diff_tables(loaded.directory, load(loaded, 2).directory).collect()
    assert change[:2] == ("contacts", "update")
    expected_row = change.old_row.replace(
        '"updated_at":"2025-03-02', '"updated_at":"2025-03-03'
    )
    assert change.new_row == expected_row


def test_backfill_quarantines_invalid_rows(spark, stored):
    rows = [
        make_staged_row(1, department="Sales"),
        make_staged_row(2, department="Audit", email="ADA@example.com"),
        make_staged_row(2, department="Never", first_name=None, email=" "),
    ]
    result = ingest.backfill(
        stored(companies=[(1, "Old")]), make_df(spark, "staged_rows", rows)
    )
    tables = by_hand.collect_snapshot(result)
    assert tables["contacts"] == {
        "ADA@example.com": ("Ada", "Oak", None, "Audit", day(2), day(2))
    }
    assert (tables["companies"], tables["departments"]) == (set(), {"Sales", "Audit"})
    quarantined = [row.asDict() for row in result.table("quarantine").collect()]
    assert quarantined == [{**rows[2], "reason": "null_first_name,blank_email"}]


def test_staging_overwrites_previous_batch(spark, blank, tmp_path):
    snapshot = blank
    for batch in ([make_staged_row()] * 3, [make_staged_row(zip=" 01 ")] * 2):
        snapshot = ingest.stage_batch(snapshot, make_df(spark, "staged_rows", batch))
    assert [row.zip for row in snapshot.table("staging").collect()] == [" 01 "] * 2
    assert len(list((tmp_path / "tables" / "staging").iterdir())) == 1
