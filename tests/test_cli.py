"""End-to-end CLI tests, from the initial CSV load to export. All contact data is synthetic."""

import json

import pytest

from contactloom.cli import main
from tests.folders import (
    make_csv_text,
    make_df,
    make_request,
    make_staged_row,
    write_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_from_initial_load_to_export(run, tmp_path):
    tables_dir = tmp_path / "tables"
    csv_path = tmp_path / "list.csv"
    log_path = tmp_path / "log.json"
    csv_path.write_text(
        make_csv_text([make_staged_row(city="Salem", state="or", phone1="555-0101")])
    )
    (load_summary,) = run("load-csv", csv_path, tables_dir)
    assert (load_summary["version"], load_summary["row_counts"]["contacts"]) == (1, 1)

    phone = {"email": "ada@example.com", "kind": "fax", "number": "555-0102"}
    requests = [
        make_request(1, "post_phone", phone),
        make_request(2, "post_state", "{"),
    ]
    log_path.write_text(
        "\n".join(json.dumps(request, default=str) for request in requests)
    )
    run("apply-requests", log_path, tables_dir, "--format", "json")

    assert [p["kind"] for p in run("get", "phones", tables_dir, phone["email"])] == [
        "fax",
        "principal",
    ]
    assert [r["bad_fields"] for r in run("show", tables_dir, "rejected_requests")] == [
        "body"
    ]
    assert [c["name"] for c in run("list-cities", tables_dir, "--state", "Or")] == [
        "Salem"
    ]
    assert [s["code"] for s in run("list-states", tables_dir)] == ["OR"]
    assert [row["table_name"] for row in run("diff", tables_dir, 1)] == ["phones"]

    run("stage-csv", csv_path, tables_dir)
    states_query = "SELECT s.state AS raw, f.state FROM staging s JOIN contacts_flat f USING (email)"
    assert run("sql", tables_dir, states_query) == [{"raw": "or", "state": "OR"}]

    run("export", "json", tables_dir, tmp_path / "out")
    run("export", "csv", tables_dir, tmp_path / "out", status=1)
    exported_json = "".join(
        path.read_text() for path in (tmp_path / "out").glob("part-*")
    )
    assert [json.loads(exported_json)] == run("list-contacts", tables_dir)


def test_maintenance_commands_after_backfill(spark, run, tmp_path):
    tables_dir = tmp_path / "tables"
    batches_dir = tmp_path / "batches"
    deletions_path = tmp_path / "listed.json"

    def run_and_count_contacts(*command):
        return run(*command)[0]["row_counts"]["contacts"]

    rows = [
        make_staged_row(1, company_name="Acme"),
        make_staged_row(2, email="ADA@example.com", company_name="Acme"),
    ]
    make_df(spark, "staged_rows", rows).write.parquet(str(batches_dir))
    assert run_and_count_contacts("backfill", batches_dir, tables_dir) == 1
    assert run_and_count_contacts("resume-loads", batches_dir, tables_dir) == 2
    assert run_and_count_contacts("merge-duplicates", "contacts", tables_dir) == 1

    deletions_path.write_text('{"deletion_id": 1, "company_id": 1}')
    run(
        "apply-deletions",
        deletions_path,
        tables_dir,
        "--format",
        "json",
        "--at",
        "2025-04-01",
    )
    run("compact", tables_dir)
    run("copy", tables_dir, tmp_path / "copy")
    (contact,) = run("show", tmp_path / "copy", "contacts")
    assert (contact["company_id"], contact["updated_at"]) == (
        None,
        "2025-04-01T00:00:00.000Z",
    )


def test_stream_processes_available_input_and_terminates(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    tables_dir = tmp_path / "tables"
    make_df(spark, "staged_rows", [make_staged_row(), make_staged_row()]).write.parquet(
        str(input_dir)
    )
    run("stream", "survivors", input_dir, tables_dir)
    assert [row["source_rows"] for row in run("show", tables_dir, "survivors")] == [2]


def test_query_writes_full_result_to_parquet(spark, run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    assert run("query", "contacts_flat", data_dir, "--out", tmp_path / "flat") == []
    contact_count = spark.read.parquet(str(data_dir / "contacts.parquet")).count()
    assert spark.read.parquet(str(tmp_path / "flat")).count() == contact_count


def test_missing_input_fails_without_creating_output(run, tmp_path):
    for command in ("load-csv", "load-staged", "apply-requests"):
        run(command, tmp_path / "absent", tmp_path / "tables", status=2)
    assert not (tmp_path / "tables").exists()


def test_reports_load_failures(run, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    tables_dir = tmp_path / "tables"
    input_dir.mkdir()
    (input_dir / "cut off.csv").write_text('header\n"Ada')
    (input_dir / "nameless.csv").write_text(
        make_csv_text([make_staged_row(first_name=None)])
    )
    run("stage-csv", input_dir / "cut off.csv", tables_dir, status=1)
    assert [row["problem"] for row in run("show", tables_dir, "staged_files")] == [
        "unclosed_quote"
    ]
    run("load-csv", input_dir / "cut off.csv", tables_dir, status=1)
    run("load-csv", input_dir, tables_dir, status=3)

    (input_dir / "sound.csv").write_text(make_csv_text([make_staged_row()]))
    assert (
        run("load-csv", input_dir, tables_dir)[0]["last_load"]["refused_batches"] == 2
    )
    assert "contacts: 1," in caplog.messages[-1]


def test_watch_loads_each_file_exactly_once(run, tmp_path):
    input_dir = tmp_path / "inbox"
    tables_dir = tmp_path / "tables"
    input_dir.mkdir()
    (input_dir / "b [50%+].csv").write_text(
        make_csv_text([make_staged_row(last_name="Oak")])
    )
    run("watch-csv", input_dir, tables_dir)
    (input_dir / "a.csv").write_text(make_csv_text([make_staged_row(last_name="Pine")]))
    (input_dir / "cut off.csv").write_text('header\n"Ada')
    run("watch-csv", input_dir, tables_dir)

    assert [row["last_name"] for row in run("list-contacts", tables_dir)] == ["Pine"]
    file_statuses = sorted(
        tuple(row.values())[:3] for row in run("show", tables_dir, "file_verdicts")
    )
    assert file_statuses == [
        (1, "b [50%+].csv", "ok"),
        (2, "a.csv", "ok"),
        (3, "cut off.csv", "unclosed_quote"),
    ]


def test_watch_scans_subdirectories_and_logs_skipped_files(run, tmp_path, caplog):
    input_dir = tmp_path / "_inbox"
    tables_dir = tmp_path / "tables"
    (input_dir / "march").mkdir(parents=True)
    for name in ("march/a.csv", "march/.b.csv", "_c.csv"):
        (input_dir / name).write_text(make_csv_text([make_staged_row(last_name=name)]))
    (input_dir / "d.csv").touch()
    (input_dir / "_SUCCESS").touch()
    run("watch-csv", input_dir, tables_dir)

    assert [row["last_name"] for row in run("list-contacts", tables_dir)] == [
        "march/a.csv"
    ]
    assert [row["file_name"] for row in run("show", tables_dir, "file_verdicts")] == [
        "a.csv"
    ]
    skipped_files = [
        r.args[0].rpartition("_inbox/")[2] for r in caplog.records if "hidden" in r.msg
    ]
    assert skipped_files == ["_c.csv", "d.csv", "march/.b.csv"]
    run("watch-csv", tmp_path / "nowhere", tables_dir, status=2)


def test_audit_fails_on_orphan_rows(run, tmp_path):
    valid_dir = write_folder(tmp_path / "sound")
    corrupt_dir = write_folder(tmp_path / "damaged", phones=[(1, "fax", "555-0101")])
    assert len(run("audit", valid_dir, tmp_path / "nothing")) == 8
    counts = run("audit", corrupt_dir, tmp_path / "findings", status=1)
    assert [row["table_name"] for row in counts if row["orphan_rows"]] == ["phones"]
