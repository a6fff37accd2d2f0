"""Queries that replay stored input through the streaming jobs, restarting after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from contactloom.model import FLAT_FIELDS
from contactloom.plans import views
from contactloom.queries.trial import create_empty_tables, open_scratch_tables
from contactloom.sources.inputs import read_input
from contactloom.sources.snapshots import Snapshot
from contactloom.streaming import aggregates, directory
from contactloom.streaming.replay import (
    StreamJob,
    split_into_micro_batches,
    replay_stream,
)

NUM_MICRO_BATCHES = 3


def _replay_in_order(
    spark: SparkSession, data_dir: str, job: StreamJob, name: str, by: str
) -> Snapshot:
    micro_batches = split_into_micro_batches(
        read_input(spark, data_dir, name), col(by), NUM_MICRO_BATCHES
    )
    return replay_stream(job, open_scratch_tables(spark, data_dir), name, micro_batches)


def _replay_out_of_order(
    spark: SparkSession, data_dir: str, job: StreamJob, name: str, *by: str
) -> Snapshot:
    df = read_input(spark, data_dir, name)
    micro_batches = [
        df.filter(pmod(F.hash(*by), lit(NUM_MICRO_BATCHES)) == n)
        for n in range(NUM_MICRO_BATCHES)
    ]
    return replay_stream(job, create_empty_tables(spark), name, micro_batches)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files as they arrive, and return the resulting contacts."""
    tables = _replay_in_order(
        spark, data_dir, directory.ingest_uploads, "upload_files", by="file_id"
    )
    return views.flatten_with_main_phones(tables.directory, "updated_at")


def stream_apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write requests as they arrive, and return the resulting contacts."""
    tables = _replay_in_order(
        spark, data_dir, directory.serve_writes, "api_requests", by="seq"
    )
    return views.flatten_with_phone_text(tables.directory)


def stream_contact_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve contact lookups as they arrive, each reflecting exactly the writes logged before it."""
    tables = _replay_in_order(
        spark, data_dir, directory.answer_lookups, "api_requests", by="seq"
    )
    return tables.table("lookup_answers")


def stream_late_contact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest requested state of each contact from an out-of-order request log."""
    tables = _replay_out_of_order(
        spark, data_dir, aggregates.track_requested_contacts, "api_requests", "seq"
    )
    return tables.table("requested_contacts")


def stream_hourly_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and late write requests per hour and route from an out-of-order log."""
    tables = _replay_out_of_order(
        spark, data_dir, aggregates.track_hourly_traffic, "api_requests", "seq"
    )
    return tables.table("hourly_traffic")


def stream_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of staged rows, keeping the highest-ranked row per email."""
    tables = _replay_out_of_order(
        spark, data_dir, aggregates.track_survivors, "staged_rows", *FLAT_FIELDS
    )
    return tables.table("survivors").drop("dept_key")
