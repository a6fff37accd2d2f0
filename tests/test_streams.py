"""Test that streams match batch results across micro-batch splits, redelivery and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from contactloom.plans import views
from contactloom.sources.inputs import stream_input
from contactloom.sources.snapshots import open_tables
from contactloom.streaming import aggregates, directory
from contactloom.streaming.pieces import publish_micro_batches
from contactloom.streaming.replay import replay_stream
from tests.folders import (
    make_edge_case_tables,
    make_csv_text,
    day,
    make_df,
    make_request,
    count_rows_written,
    make_staged_row,
)
from tests.stated import assert_matches_sql

TABLES = make_edge_case_tables(seed=7)


def _replay(spark, job, snapshot, name, batches):
    return replay_stream(
        job, snapshot, name, [make_df(spark, name, batch) for batch in batches]
    )


def _get_data_dir(snapshot):
    return snapshot.folder.removeprefix("file:")


def _make_overlapping_batches():
    requests = sorted(TABLES["api_requests"], key=lambda row: row["seq"])
    return [requests[:150], requests[:20] + requests[130:]]


def test_writes_are_deduplicated_across_micro_batches(spark, stored):
    initial = stored(**TABLES)
    result = _replay(
        spark,
        directory.serve_writes,
        initial,
        "api_requests",
        _make_overlapping_batches(),
    )
    assert_matches_sql(
        views.flatten_with_phone_text(result.directory),
        "apply_requests",
        _get_data_dir(initial),
    )
    rejected_seqs = [row.seq for row in result.table("rejected_requests").collect()]
    assert rejected_seqs and len(rejected_seqs) == len(set(rejected_seqs))


def test_lookups_are_deduplicated_across_micro_batches(spark, stored):
    initial = stored(**TABLES)
    result = _replay(
        spark,
        directory.answer_lookups,
        initial,
        "api_requests",
        _make_overlapping_batches(),
    )
    assert_matches_sql(
        result.table("lookup_answers"), "stream_contact_lookups", _get_data_dir(initial)
    )


@pytest.mark.parametrize(
    "job, table, stated",
    [
        (
            aggregates.track_requested_contacts,
            "requested_contacts",
            "stream_late_contact_upserts",
        ),
        (aggregates.track_hourly_traffic, "hourly_traffic", "stream_hourly_rejections"),
    ],
)
def test_late_and_duplicate_requests_are_counted_once(
    spark, stored, settings, job, table, stated
):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    newest_first = sorted(TABLES["api_requests"], key=lambda row: -row["seq"])
    batches = [
        newest_first[:200],
        newest_first[100:] + random.Random(1).sample(newest_first, 50),
    ]
    initial = stored(**TABLES)
    result = _replay(spark, job, initial, "api_requests", batches)
    assert_matches_sql(result.table(table), stated, _get_data_dir(initial))


def test_earlier_row_becomes_survivor_when_its_department_is_most_frequent(
    spark, blank
):
    bo = {"email": "bo@example.com"}
    batches = [
        [
            make_staged_row(department="Audit"),
            make_staged_row(department="Sales", company_name="First"),
        ],
        [
            make_staged_row(department="", zip="2", **bo),
            make_staged_row(department="sales"),
        ],
        [
            make_staged_row(department=None, zip="1", **bo),
            make_staged_row(department="Legal"),
        ],
    ]
    result = _replay(spark, aggregates.track_survivors, blank, "staged_rows", batches)
    columns = (
        "email_key",
        "company_name",
        "zip",
        "department",
        "dept_count",
        "source_rows",
    )
    assert sorted(result.table("survivors").select(*columns).collect()) == [
        ("ada@example.com", "First", None, "Sales", 2, 4),
        ("bo@example.com", None, "2", None, 1, 2),
    ]


def test_running_stream_retains_only_latest_versions(
    spark, blank, tmp_path, monkeypatch
):
    monkeypatch.setattr("contactloom.streaming.pieces.VERSIONS_KEPT", 2)
    input_dir = str(tmp_path / "inbox")
    for _ in range(4):
        make_df(spark, "staged_rows", [make_staged_row()]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    stream_df = stream_input(spark, input_dir, "staged_rows", files_per_piece=1)

    def replace_report(snapshot, counts_df):
        return snapshot.write({"report": counts_df}).publish()

    counts_df = stream_df.groupBy("email").count()
    query = publish_micro_batches(
        counts_df, blank.folder, "report", replace_report, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert open_tables(spark, blank.folder).table("report").first()["count"] == 4
    assert len(list(Path(_get_data_dir(blank), "report").iterdir())) == 2


def _make_upload(file_id, *rows):
    return file_id, "list.csv", day(file_id), make_csv_text(rows)


def _make_people(ids):
    return [
        {"first_name": "Ada", "last_name": "Oak", "email": f"n{n}@b.c"} for n in ids
    ]


def test_redelivered_file_is_loaded_once(spark, blank):
    first = _make_upload(1, make_staged_row())
    second = _make_upload(2, make_staged_row(last_name="Pine"))
    batches = [[first, second, second], [first]]
    result = _replay(spark, directory.ingest_uploads, blank, "upload_files", batches)
    assert result.table("contacts").first().last_name == "Pine"
    verdicts_df = result.table("file_verdicts").select("file_id", "records")
    assert sorted(verdicts_df.collect()) == [(1, 1), (2, 1)]


@pytest.mark.parametrize(
    "job, name",
    [
        (directory.ingest_uploads, "upload_files"),
        (directory.serve_writes, "api_requests"),
        (directory.answer_lookups, "api_requests"),
        (aggregates.track_requested_contacts, "api_requests"),
        (aggregates.track_survivors, "staged_rows"),
    ],
)
def test_single_row_micro_batch_is_written_incrementally(spark, blank, job, name):
    def make_batch(ids):
        if name == "api_requests":
            return [
                make_request(n, "post_contact", body)
                for n, body in zip(ids, _make_people(ids))
            ]
        rows = [make_staged_row(**person) for person in _make_people(ids)]
        return rows if name == "staged_rows" else [_make_upload(ids[0], *rows)]

    result = _replay(
        spark, job, blank, name, [make_batch(range(100)), make_batch([100])]
    )
    assert 1 <= count_rows_written(result) <= 4


def test_new_checkpoint_does_not_skip_input(spark, blank, tmp_path):
    def post_company(snapshot, seq):
        batch = [make_request(seq, "post_company", {"name": f"Firm {seq}"})]
        return _replay(spark, directory.serve_writes, snapshot, "api_requests", [batch])

    result = post_company(post_company(blank, 1).branch(str(tmp_path / "branch")), 2)
    assert sorted(result.table("companies").collect()) == [(1, "Firm 1"), (2, "Firm 2")]


def test_new_checkpoint_resets_aggregate_counts(spark, blank, tmp_path):
    def stream_emails(snapshot, *emails):
        batch = [make_staged_row(email=email) for email in emails]
        return _replay(
            spark, aggregates.track_survivors, snapshot, "staged_rows", [batch]
        )

    result = stream_emails(
        stream_emails(blank, "a", "a", "b").branch(str(tmp_path / "branch")), "a"
    )
    assert result.table("survivors").select("email", "source_rows").collect() == [
        ("a", 1)
    ]


@pytest.mark.parametrize("crash", ["before publishing", "after publishing"])
def test_micro_batch_is_published_exactly_once_after_crash(
    spark, blank, tmp_path, crash
):
    input_dir = str(tmp_path / "inbox")
    pending_crashes = [crash]

    def crash_once(crash_point):
        if crash_point in pending_crashes:
            raise OSError(pending_crashes.pop())

    def publish(snapshot, counts_df):
        draft = snapshot.write(appended={"counts": counts_df})
        crash_once("before publishing")
        published = draft.publish()
        crash_once("after publishing")
        return published

    def run_stream():
        counts_df = (
            stream_input(spark, input_dir, "staged_rows").groupBy("email").count()
        )
        publish_micro_batches(
            counts_df, blank.folder, "counts", publish
        ).awaitTermination()

    make_df(spark, "staged_rows", [make_staged_row()] * 2).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException):
        run_stream()
    make_df(spark, "staged_rows", [make_staged_row()]).write.parquet(
        input_dir, mode="append"
    )
    run_stream()
    counts = open_tables(spark, blank.folder).table("counts").collect()
    assert sorted(row["count"] for row in counts) == [2, 3]
    assert Path(_get_data_dir(blank), "_streams", "counts").is_dir()
