"""Ingest contact lists into the directory."""

import logging
from collections.abc import Callable, Iterable, Sequence
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from contactloom.jobs.publishing import Tables, publish_merge
from contactloom.model import FLAT_FIELDS, with_parent_tables
from contactloom.operators.combine import union_by_name
from contactloom.operators.scratch import scratch_scope
from contactloom.plans.loads import (
    EXIT_CODES,
    Load,
    summarize_batches,
    file_verdicts,
    prepare_file_load,
    prepare_load,
    split_invalid_rows,
)
from contactloom.plans.merge import Merge
from contactloom.plans.quality import top_duplicates
from contactloom.sources.csv_files import CsvScan, scan_files
from contactloom.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

# Maps each table to its row count column in the load ledger.
LEDGER_COLUMNS = {
    "states": "state_rows",
    "cities": "city_rows",
    "companies": "company_rows",
    "departments": "department_rows",
    "contacts": "contact_rows",
    "addresses": "address_rows",
    "phones": "phone_rows",
    "memberships": "membership_rows",
}


class Mode(Enum):
    """Whether a batch is upserted into the directory or overwrites it."""

    UPSERT = "upsert"
    REPLACE = "replace"


def load_staged(
    snapshot: Snapshot, staged_df: DataFrame, mode: Mode = Mode.UPSERT
) -> Snapshot:
    """Load staged batches in ascending ``batch_no`` order. A rejected batch changes nothing.

    Also publishes ``load_report``, with the status and row counts of each batch, and
    ``load_duplicates``, with each batch's most frequently duplicated emails.
    """
    with scratch_scope(snapshot.spark):
        load = prepare_load(staged_df)
        return _publish_load(snapshot, load, mode, _build_load_reports(load))


def load_csv(
    snapshot: Snapshot, paths: str | Sequence[str], mode: Mode = Mode.UPSERT
) -> Snapshot:
    """Load CSV files, or folders of CSV files, in name order. A missing path raises an error."""
    verdicts_df = snapshot.table(
        "file_verdicts", or_empty=StructType().add("file_id", "long")
    )
    max_file_id = verdicts_df.agg(F.max("file_id")).first()[0] or 0
    with scratch_scope(snapshot.spark):
        return load_scan(snapshot, scan_files(snapshot.spark, paths, max_file_id), mode)


def load_scan(snapshot: Snapshot, scan: CsvScan, mode: Mode = Mode.UPSERT) -> Snapshot:
    """Load each scanned file as one batch, and append its load status to ``file_verdicts``."""
    with scratch_scope(snapshot.spark):
        load = prepare_file_load(scan)
        logs = {"file_verdicts": file_verdicts(scan.files, load)}
        return _publish_load(snapshot, load, mode, _build_load_reports(load), logs)


def backfill(snapshot: Snapshot, staged_df: DataFrame) -> Snapshot:
    """Rebuild the directory from all staged rows, treated as a single batch.

    Rows missing a name or an email go to the ``quarantine`` table, so the batch is never rejected.
    """
    valid_df, invalid_df = split_invalid_rows(staged_df)
    with scratch_scope(snapshot.spark):
        # A plain literal would be constant-folded into the batch_no joins, leaving no join key.
        constant_batch_no = when(isnotnull("batch_no"), 1).cast("long")
        load = prepare_load(valid_df.withColumn("batch_no", constant_batch_no))
        return _publish_load(
            snapshot.emptied(), load, Mode.UPSERT, {"quarantine": invalid_df}
        )


def load_tables(
    snapshot: Snapshot, staged_df: DataFrame, table_names: Iterable[str]
) -> Snapshot:
    """Load only the given tables and the parent tables they reference."""
    with scratch_scope(snapshot.spark):
        changes = prepare_load(staged_df).changes(with_parent_tables(table_names))
        return publish_merge(snapshot, Merge(snapshot.directory, changes, closed=True))


def _build_load_reports(load: Load) -> Tables:
    duplicates_df = top_duplicates(load.tally, copies="rows")
    return {"load_report": load.batches, "load_duplicates": duplicates_df}


def _publish_load(
    snapshot: Snapshot,
    load: Load,
    mode: Mode,
    reports: Tables,
    logs: Tables | None = None,
) -> Snapshot:
    summary = summarize_batches(load.batches)
    log.info(
        "staged %d rows; refused %d batches",
        summary.staged_rows,
        summary.refused_batches,
    )
    snapshot = snapshot.noting(last_load=summary.asDict())
    if summary.last_batch is None:
        return publish_merge(snapshot, Merge(snapshot.directory, {}), reports, logs)
    if mode is Mode.REPLACE:
        # Each accepted batch would truncate the tables, so only the last one needs to be loaded.
        snapshot = snapshot.emptied()
        load = load.only(col("batch_no") == summary.last_batch)
    merge = Merge(snapshot.directory, load.changes(), closed=True)
    return publish_merge(snapshot, merge, reports, logs)


def stage_batch(snapshot: Snapshot, raw_df: DataFrame) -> Snapshot:
    """Overwrite the ``staging`` table with the given raw rows, without cleaning them."""
    return (
        snapshot.write({"staging": raw_df.select(*FLAT_FIELDS)})
        .publish()
        .retire(keep=1)
    )


def stage_csv(snapshot: Snapshot, paths: str | Sequence[str]) -> Snapshot:
    """Stage the records of well-formed files, and report each file's status in ``staged_files``."""
    with scratch_scope(snapshot.spark):
        scan = scan_files(snapshot.spark, paths)
        column_mapping = {
            "file_id": "batch_no",
            "records": "staged",
            "problem": "reason",
        }
        summary = summarize_batches(scan.files.withColumnsRenamed(column_mapping))
        draft = snapshot.write({"staged_files": scan.files}).noting(
            last_load=summary.asDict()
        )
        return stage_batch(draft, scan.rows)


def get_exit_code(published: Snapshot) -> int:
    """Return the last rejection's exit code if the last load rejected all its input, otherwise 0."""
    summary = published.notes["last_load"]
    return (
        EXIT_CODES[summary["last_refusal"] or "ok"]
        if summary["last_batch"] is None
        else 0
    )


def list_batch_numbers(df: DataFrame) -> list[int]:
    """Return the sorted distinct batch numbers. Collects one row per batch, whatever its size."""
    return sorted(row.batch_no for row in df.select("batch_no").distinct().collect())


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Return one row per processed batch, with its status and each table's resulting row count."""
    count_columns_ddl = ", ".join(
        f"{column} bigint" for column in LEDGER_COLUMNS.values()
    )
    schema = StructType.fromDDL(f"batch_no bigint, status string, {count_columns_ddl}")
    return snapshot.table("load_ledger", or_empty=schema)


def resume_loads(
    snapshot: Snapshot,
    staged_df: DataFrame,
    batches_per_version: int | None = None,
    before_write: Callable[[str], None] | None = None,
) -> Snapshot:
    """Load the batches that are not yet recorded in the ``load_ledger`` table.

    The ledger is published atomically with the tables, so the job is safe to restart after an
    interruption at any point. All pending batches are merged at once, unless
    ``batches_per_version`` is set to limit the work lost to an interruption.
    """
    if batches_per_version is not None and batches_per_version < 1:
        raise ValueError("batches_per_version must be at least 1")
    processed = set(list_batch_numbers(read_ledger(snapshot)))
    pending = [
        batch_no
        for batch_no in list_batch_numbers(staged_df)
        if batch_no not in processed
    ]

    while pending:
        batch_numbers = pending[:batches_per_version]
        with scratch_scope(snapshot.spark):
            load = prepare_load(staged_df.filter(col("batch_no").isin(batch_numbers)))
            changes = (
                {}
                if summarize_batches(load.batches).last_batch is None
                else load.changes()
            )
            merge = Merge(snapshot.directory, changes, closed=True)
            build_ledger = partial(_build_ledger_entries, load, merge)
            snapshot = publish_merge(
                snapshot, merge, before_write=before_write, accounts=build_ledger
            )
        pending = pending[len(batch_numbers) :]
    return snapshot


def _build_ledger_entries(load: Load, merge: Merge, written: Tables) -> Tables:
    """Build one ledger entry per batch.

    Loads never delete rows, so a table's row count is its existing rows plus the running total of
    inserts per batch.
    """
    existing = merge.stored.replacing(
        {"memberships": merge.stored["memberships"].distinct()}
    )
    marker_dfs = [
        existing[name].select(lit(1).alias(column))
        for name, column in LEDGER_COLUMNS.items()
    ]
    for name in merge.changes:
        inserted_df = merge.added(name, written[name]).withColumnRenamed(
            "added_in", "batch_no"
        )
        marker_dfs.append(
            inserted_df.select("batch_no", lit(1).alias(LEDGER_COLUMNS[name]))
        )
    batch_counts_df = (
        union_by_name([*marker_dfs, load.batches.select("batch_no", "status")])
        .groupBy("batch_no")
        .agg(
            bool_or(col("status") == "refused").alias("refused"),
            *(count(column).alias(column) for column in LEDGER_COLUMNS.values()),
        )
    )
    cumulative_window = Window.orderBy(asc_nulls_first("batch_no"))
    entries_df = batch_counts_df.select(
        "batch_no",
        when(col("refused"), "refused").otherwise("loaded").alias("status"),
        *(
            F.sum(column).over(cumulative_window).alias(column)
            for column in LEDGER_COLUMNS.values()
        ),
    )
    return {"load_ledger": entries_df.filter(isnotnull("batch_no"))}
