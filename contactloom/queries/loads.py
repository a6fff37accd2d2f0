"""Queries that load staged batches and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from contactloom.jobs import ingest
from contactloom.jobs.publishing import add_step_columns
from contactloom.plans import history, loads, survivors, views
from contactloom.plans.merge import Merge
from contactloom.queries.trial import create_empty_tables, open_scratch_tables
from contactloom.sources.csv_files import CsvScan, scan_uploads
from contactloom.sources.inputs import read_input
from contactloom.sources.snapshots import Snapshot, open_tables, read_directory


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_rows")


def _prepare_staged_load(spark: SparkSession, data_dir: str) -> loads.Load:
    return loads.prepare_load(_read_staged(spark, data_dir))


def _scan_uploaded_files(spark: SparkSession, data_dir: str) -> CsvScan:
    return scan_uploads(read_input(spark, data_dir, "upload_files"))


def _load_table(spark: SparkSession, data_dir: str, table: str) -> Snapshot:
    return ingest.load_tables(
        open_scratch_tables(spark, data_dir), _read_staged(spark, data_dir), [table]
    )


def _with_batch(published: Snapshot, table: str) -> DataFrame:
    return add_step_columns(published, table, "added_in").withColumnRenamed(
        "added_in", "added_in_batch"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of well-formed uploads, and list rejected files in ``refused_files``."""
    scan = _scan_uploaded_files(spark, data_dir)
    rejected_files = scan.files.filter(isnotnull("problem")).drop("records")
    create_empty_tables(spark).write({"refused_files": rejected_files}).publish()
    return scan.rows.drop("received_at")


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each uploaded file would load, with the rejection reason if not."""
    scan = _scan_uploaded_files(spark, data_dir)
    return loads.file_verdicts(scan.files, loads.prepare_file_load(scan))


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with each batch in turn, and return its final contents."""
    staged = _read_staged(spark, data_dir)
    snapshot = create_empty_tables(spark)
    batches = [
        staged.filter(col("batch_no") == batch_no)
        for batch_no in ingest.list_batch_numbers(staged)
    ]
    for batch in batches or [staged]:
        snapshot = ingest.stage_batch(snapshot, batch)
    return snapshot.table("staging")


def pick_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rows, keeping one survivor per batch and email."""
    return survivors.pick_survivors(_read_staged(spark, data_dir))


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each uploaded file atomically, and return the resulting contacts."""
    published = ingest.load_scan(
        open_scratch_tables(spark, data_dir), _scan_uploaded_files(spark, data_dir)
    )
    return views.flatten_with_main_phones(published.directory, "updated_at")


def csv_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every uploaded file, and return the exit code and running totals for each."""
    tables = open_scratch_tables(spark, data_dir)
    written = ingest.load_scan(tables, _scan_uploaded_files(spark, data_dir)).written
    added_in = (
        written["contacts"].select("added_in")
        if "contacts" in written
        else spark.range(0)
    )
    return loads.get_file_outcomes(
        written["file_verdicts"], added_in, tables.table("contacts").count()
    )


def ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged batches into the eight tables, and return the resulting contacts."""
    published = ingest.load_staged(
        open_scratch_tables(spark, data_dir), _read_staged(spark, data_dir)
    )
    return views.flatten_with_main_phones(published.directory)


def ingest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight tables from the last valid batch, and return the resulting contacts."""
    tables = open_scratch_tables(spark, data_dir)
    staged = _read_staged(spark, data_dir)
    published = ingest.load_staged(tables, staged, ingest.Mode.REPLACE)
    return views.flatten_with_main_phones(published.directory)


class _SimulatedCrash(Exception):
    """Raised deliberately to simulate a crash during a load."""


def _crash_mid_write(table: str) -> None:
    if table in ("addresses", "phones", "memberships", "load_ledger"):
        raise _SimulatedCrash(f"before writing {table}")


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in a series of loads, resume from disk, and return the load ledger.

    The first half of the batches is published. The next batch fails after writing contacts and
    their parent tables, but before writing the remaining tables.
    """
    staged = _read_staged(spark, data_dir)
    tables = open_scratch_tables(spark, data_dir).publish()
    batch_numbers = ingest.list_batch_numbers(staged)
    first_half = staged.filter(
        col("batch_no").isin(batch_numbers[: len(batch_numbers) // 2])
    )
    tables = ingest.resume_loads(tables, first_half)
    try:
        ingest.resume_loads(
            tables, staged, batches_per_version=1, before_write=_crash_mid_write
        )
    except _SimulatedCrash:
        return ingest.read_ledger(
            ingest.resume_loads(open_tables(spark, tables.folder), staged)
        )
    if batch_numbers:
        raise RuntimeError("the loads were not stopped, so no restart was rehearsed")
    return ingest.read_ledger(tables)


def backfill_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty directory from all valid staged rows, and return its contacts."""
    published = ingest.backfill(
        create_empty_tables(spark), _read_staged(spark, data_dir)
    )
    return views.flatten_with_main_phones(published.directory)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged, dropped and surviving rows and inserted, updated and total contacts per batch."""
    return loads.compute_batch_stats(
        _prepare_staged_load(spark, data_dir), read_directory(spark, data_dir)
    )


def load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new state codes from the survivor rows, and return all states."""
    return _with_batch(_load_table(spark, data_dir, "states"), "states")


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new cities and their states from the survivor rows, and return all cities."""
    published = _load_table(spark, data_dir, "cities")
    state_codes = published.table("states").selectExpr("state_id", "code AS state_code")
    cities = _with_batch(published, "cities").join(state_codes, "state_id")
    return cities.select("city_id", "name", "state_code", "added_in_batch")


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new companies from the survivor rows, and return all companies."""
    return _with_batch(_load_table(spark, data_dir, "companies"), "companies")


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new departments from any row of an accepted batch, and return all departments."""
    return _with_batch(_load_table(spark, data_dir, "departments"), "departments")


def load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contacts by exact email, and return all contacts with their audit timestamps."""
    published = _load_table(spark, data_dir, "contacts")
    return views.build_people_view(published.directory, "created_at", "updated_at")


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the address of every loaded contact, and return all addresses by email."""
    published = _load_table(spark, data_dir, "addresses")
    emails = views.get_id_mapping(published.directory, "contacts")
    return emails.join(
        views.build_locations_view(published.directory), "contact_id"
    ).drop("contact_id")


def unpivot_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot accepted batches to one row per phone number and kind, including overwritten ones."""
    phones = _prepare_staged_load(spark, data_dir).changes(["phones"])["phones"]
    return phones.select(col("step").alias("batch_no"), "email", "kind", "number")


def load_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert phones from the two phone columns, and return all phones by email."""
    published = _load_table(spark, data_dir, "phones")
    return views.get_phones_by_email(published.directory).drop("contact_id")


def load_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every department listed for a contact, and return all memberships by name."""
    published = _load_table(spark, data_dir, "memberships")
    return (
        _with_batch(published, "memberships")
        .join(views.get_id_mapping(published.directory, "contacts"), "contact_id")
        .join(views.get_id_mapping(published.directory, "departments"), "department_id")
        .select("email", "department", "added_in_batch")
    )


def assign_contact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gapless ids that the loads would assign to new contacts."""
    changes = _prepare_staged_load(spark, data_dir).changes(["contacts"])
    ids = Merge(read_directory(spark, data_dir), changes).ids("contacts")
    return ids.select("email", col("added_in").alias("batch_no"), "contact_id").dropna()


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that each batch would insert, update or rewrite with the same values."""
    return history.build_change_feed(
        _prepare_staged_load(spark, data_dir), read_directory(spark, data_dir)
    )


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each contact across the loads."""
    tables = open_scratch_tables(spark, data_dir)
    versions = history.build_contact_versions(
        _prepare_staged_load(spark, data_dir), tables.directory
    )
    return (
        tables.write({"contact_history": versions}).publish().table("contact_history")
    )


def reverted_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that a later batch would revert to an earlier version."""
    return history.find_reverted_contacts(
        _prepare_staged_load(spark, data_dir), read_directory(spark, data_dir)
    )


def ingest_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged batches, and return the row-level diff of the eight tables."""
    tables = open_scratch_tables(spark, data_dir)
    published = ingest.load_staged(tables, _read_staged(spark, data_dir))
    return history.diff_tables(
        tables.directory, published.directory, published.row_counts
    )
