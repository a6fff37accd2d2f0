"""Load, change, check and read a contact directory."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from contactloom.functions.json_text import to_json_object
from contactloom.jobs import exports, ingest, publishing, recovery, upkeep, writes
from contactloom.model import INPUT_SCHEMAS
from contactloom.operators.constraints import ConstraintError
from contactloom.plans import reads, views
from contactloom.plans.history import diff_tables
from contactloom.plans.requests import WRITE_ROUTES
from contactloom.queries.catalog import QUERIES
from contactloom.session import build_session
from contactloom.sources.csv_files import list_ignored_files, watch_files
from contactloom.sources.filesystem import Location
from contactloom.sources.inputs import read_input_at, stream_input
from contactloom.sources.snapshots import Snapshot, open_tables, read_directory
from contactloom.streaming import aggregates, directory

log = logging.getLogger(__name__)

# Results are printed up to this many rows. With --out they are written whole.
MAX_PRINTED_ROWS = 100

EXPORTS = {
    "csv": exports.export_csv,
    "json": exports.export_json,
    "cards": exports.export_cards,
}
LOOKUPS = {
    "contact": reads.get_contact,
    "address": reads.get_address,
    "phones": reads.list_phones,
}
MERGES = {
    "contacts": upkeep.merge_duplicate_contacts,
    "companies": upkeep.merge_duplicate_companies,
}
STREAMS = {
    "uploads": (directory.ingest_uploads, "upload_files"),
    "writes": (directory.serve_writes, "api_requests"),
    "lookups": (directory.answer_lookups, "api_requests"),
    "requested-contacts": (aggregates.track_requested_contacts, "api_requests"),
    "hourly-traffic": (aggregates.track_hourly_traffic, "api_requests"),
    "survivors": (aggregates.track_survivors, "staged_rows"),
}

Arguments = argparse.Namespace
CommandResult = Snapshot | DataFrame | None


def _read_input(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    return read_input_at(spark, args.input, name, args.format)


def _open_target(spark: SparkSession, args: Arguments) -> Snapshot:
    return open_tables(spark, args.tables, create=True)


def load_csv(spark: SparkSession, args: Arguments) -> CommandResult:
    """Load a CSV file, or a folder of them in name order, each file all or nothing."""
    return ingest.load_csv(
        _open_target(spark, args), args.input, ingest.Mode(args.mode)
    )


def stage_csv(spark: SparkSession, args: Arguments) -> CommandResult:
    """Keep the records of well-formed CSV files, uncleaned, as the table staging."""
    return ingest.stage_csv(_open_target(spark, args), args.input)


def load_staged(spark: SparkSession, args: Arguments) -> CommandResult:
    """Load staged batches in order, each batch all or nothing."""
    staged = _read_input(spark, args, "staged_rows")
    return ingest.load_staged(_open_target(spark, args), staged, ingest.Mode(args.mode))


def resume_loads(spark: SparkSession, args: Arguments) -> CommandResult:
    """Load the staged batches that the ledger does not list yet."""
    staged = _read_input(spark, args, "staged_rows")
    return ingest.resume_loads(
        _open_target(spark, args), staged, args.batches_per_version
    )


def backfill(spark: SparkSession, args: Arguments) -> CommandResult:
    """Rebuild the directory from all staged rows, setting the unusable ones aside."""
    return ingest.backfill(
        _open_target(spark, args), _read_input(spark, args, "staged_rows")
    )


def apply_requests(spark: SparkSession, args: Arguments) -> CommandResult:
    """Apply a log of write requests."""
    requests = _read_input(spark, args, "api_requests")
    return writes.apply_requests(
        _open_target(spark, args), requests, args.routes
    ).snapshot


def apply_deletions(spark: SparkSession, args: Arguments) -> CommandResult:
    """Delete the listed rows, cascading, clearing or refusing as each reference demands."""
    listed = _read_input(spark, args, "deletions")
    published, _ = upkeep.apply_deletions(
        open_tables(spark, args.tables), listed, args.at
    )
    return published


def replay(spark: SparkSession, args: Arguments) -> CommandResult:
    """Replay staged batches, uploaded files, write requests and deletions in time order."""
    inputs = (
        read_input_at(spark, vars(args)[name], name, args.format)
        for name in INPUT_SCHEMAS
    )
    return recovery.replay_history(_open_target(spark, args), *inputs)


def compact(spark: SparkSession, args: Arguments) -> CommandResult:
    """Fold the parts that jobs have added to each table into one, clustered by its key."""
    return publishing.compact(open_tables(spark, args.tables))


def merge_duplicates(spark: SparkSession, args: Arguments) -> CommandResult:
    """Collapse duplicate contacts or respelled companies."""
    published, _ = MERGES[args.what](open_tables(spark, args.tables))
    return published


def audit(spark: SparkSession, args: Arguments) -> CommandResult:
    """Count the rows that break a constraint, write them to a new folder, and fail if any do."""
    _print_rows(upkeep.audit(read_directory(spark, args.tables), args.folder))
    if not spark.read.parquet(args.folder).isEmpty():
        raise ConstraintError(f"the damaged rows are in {args.folder}")
    return None


def copy(spark: SparkSession, args: Arguments) -> CommandResult:
    """Write a checked copy of the eight tables to a new folder, without older versions."""
    return publishing.copy_tables(open_tables(spark, args.tables), args.folder)


def export(spark: SparkSession, args: Arguments) -> CommandResult:
    """Write the directory to a new folder as CSV, JSON lines or nested Parquet cards."""
    EXPORTS[args.what](read_directory(spark, args.tables), args.folder)
    return None


def get(spark: SparkSession, args: Arguments) -> CommandResult:
    """Look up one contact, its address or its phones by email."""
    return LOOKUPS[args.what](read_directory(spark, args.tables), args.email)


def list_contacts(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show one page of contacts in id order."""
    return reads.list_contacts(
        read_directory(spark, args.tables), args.limit, args.offset
    )


def list_states(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the states by code."""
    return reads.list_states(read_directory(spark, args.tables)).orderBy("place")


def list_cities(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the cities by state code and name."""
    return reads.list_cities(read_directory(spark, args.tables), args.state).orderBy(
        "place"
    )


def show(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show a published table, such as file_verdicts, load_duplicates or rejected_requests."""
    return open_tables(spark, args.tables).table(args.table)


def sql(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run Spark SQL over the published tables and the view contacts_flat."""
    tables = open_tables(spark, args.tables)
    for name in tables.parts:
        tables.table(name).createOrReplaceTempView(name)
    views.register_flat_view(tables.directory)
    return spark.sql(args.statement)


def diff(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the rows that were inserted, updated or deleted since an earlier version."""
    earlier = open_tables(spark, args.tables, version=args.version)
    now = open_tables(spark, args.tables)
    return diff_tables(
        earlier.directory, now.directory, earlier.row_counts, now.row_counts
    )


def stream(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a streaming job on a folder that Parquet files arrive in."""
    job, layout = STREAMS[args.what]
    arriving = stream_input(spark, args.input, layout, args.files_per_piece)
    job(arriving, args.tables, args.every).awaitTermination()
    return _open_target(spark, args)


def watch_csv(spark: SparkSession, args: Arguments) -> CommandResult:
    """Load each CSV file that appears below a folder, exactly once."""
    for path in list_ignored_files(spark, args.input):
        log.warning("%s is hidden or empty, and is only loaded by load-csv", path)
    arrivals = watch_files(spark, args.input, args.files_per_piece)
    directory.ingest_files(arrivals, args.tables, args.every).awaitTermination()
    return _open_target(spark, args)


def query(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a named query on a data folder, which is left unchanged."""
    return QUERIES[args.what](spark, args.data)


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "tables": {"help": "the folder of the directory's tables"},
    "folder": {"help": "a folder that does not exist yet"},
    "data": {"help": "a folder with the raw inputs and the tables"},
    "version": {"type": int},
    "--mode": {"choices": [mode.value for mode in ingest.Mode], "default": "upsert"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of the input",
    },
    "--routes": {"nargs": "+", "choices": WRITE_ROUTES, "default": list(WRITE_ROUTES)},
    "--at": {
        "type": _utc_time,
        "help": "the time to stamp contacts with; by default now",
    },
    "--batches-per-version": {
        "type": int,
        "help": "by default all are published together",
    },
    "--limit": {"type": int, "default": reads.DEFAULT_PAGE_SIZE},
    "--offset": {"type": int, "default": 0},
    "--state": {"type": reads.state_code, "help": "a state code, in any case"},
    "--every": {
        "help": 'such as "1 minute"; by default the job ends when it has caught up'
    },
    "--files-per-piece": {"type": int},
    "--out": {"help": "write the whole result to this new folder, as Parquet"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="contactloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[..., CommandResult], arguments: str, what: Sequence[str] = ()
    ) -> None:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run, folder=None, out=None)
        if what:
            command.add_argument(
                "what", choices=what, metavar="what", help=", ".join(what)
            )
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS.get(argument, {}))

    add(load_csv, "input tables --mode")
    add(stage_csv, "input tables")
    add(load_staged, "input tables --mode --format")
    add(resume_loads, "input tables --batches-per-version --format")
    add(backfill, "input tables --format")
    add(apply_requests, "input tables --routes --format")
    add(apply_deletions, "input tables --at --format")
    add(replay, "staged_rows upload_files api_requests deletions tables --format")
    add(compact, "tables")
    add(merge_duplicates, "tables", what=list(MERGES))
    add(audit, "tables folder")
    add(copy, "tables folder")
    add(export, "tables folder", what=list(EXPORTS))
    add(get, "tables email --out", what=list(LOOKUPS))
    add(list_contacts, "tables --limit --offset --out")
    add(list_states, "tables --out")
    add(list_cities, "tables --state --out")
    add(show, "tables table --out")
    add(sql, "tables statement --out")
    add(diff, "tables version --out")
    add(stream, "input tables --every --files-per-piece", what=list(STREAMS))
    add(watch_csv, "input tables --every --files-per-piece")
    add(query, "data --out", what=list(QUERIES))
    return parser


def _print_rows(rows: DataFrame) -> None:
    lines = rows.select(to_json_object(struct("*"))).take(MAX_PRINTED_ROWS + 1)
    for (line,) in lines[:MAX_PRINTED_ROWS]:
        print(line)
    if len(lines) > MAX_PRINTED_ROWS:
        print(
            f"only {MAX_PRINTED_ROWS} rows are shown; --out writes all of them",
            file=sys.stderr,
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exits with 2 if a path is missing, and with 1 if a check stops a job.

    A load that refuses all of its input exits with the code of the last refusal: 1 for a malformed
    file, and 3 for a survivor without a name.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("contactloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        if new_folder := args.folder or args.out:
            Location(spark, new_folder).require_unused()
        outcome = args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ConstraintError) as error:
        print(f"contactloom: {error}", file=sys.stderr)
        return 2 if isinstance(error, FileNotFoundError) else 1

    if isinstance(outcome, Snapshot):
        print(json.dumps({"version": outcome.version, **outcome.notes}))
    elif outcome is not None and args.out:
        outcome.write.parquet(args.out)
    elif outcome is not None:
        _print_rows(outcome)
    return (
        ingest.get_exit_code(outcome)
        if args.run in (load_csv, stage_csv, load_staged)
        else 0
    )
