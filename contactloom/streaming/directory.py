"""Order-dependent streaming jobs. Input must arrive in ascending ``file_id`` or ``seq`` order.

Duplicates may arrive at any time. New records that arrive late are applied in arrival order.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from contactloom.jobs.ingest import load_csv, load_scan
from contactloom.jobs.writes import apply_requests
from contactloom.operators.combine import union_by_name
from contactloom.plans.log_order import lookup_contacts_as_of
from contactloom.plans.requests import (
    CONTACT_ROUTES,
    WRITE_ROUTES,
    filter_accepted,
    evaluate_requests,
    deduplicate_requests,
    matches_route,
)
from contactloom.plans.views import CONTACT_VALUES
from contactloom.sources.csv_files import scan_uploads
from contactloom.sources.snapshots import Patch, Snapshot
from contactloom.streaming.pieces import filter_new_keys, publish_micro_batches


def ingest_uploads(
    uploads: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load each ``file_id`` once, on arrival. Rejected files are recorded and do not fail the query."""

    def process_batch(snapshot: Snapshot, piece: DataFrame) -> Snapshot:
        new_uploads_df = filter_new_keys(snapshot, "file_verdicts", piece, "file_id")
        return load_scan(snapshot, scan_uploads(new_uploads_df))

    return publish_micro_batches(uploads, folder, "uploads", process_batch, every)


def ingest_files(
    file_stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load the CSV files discovered by :func:`~contactloom.sources.csv_files.watch_files`."""

    def process_batch(snapshot: Snapshot, piece: DataFrame) -> Snapshot:
        paths = [unquote(row.path) for row in piece.collect()]
        return load_csv(snapshot, paths) if paths else snapshot.publish()

    return publish_micro_batches(file_stream, folder, "files", process_batch, every)


def serve_writes(
    request_log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Apply write requests on arrival, using ``served_requests`` to skip duplicates."""

    def process_batch(snapshot: Snapshot, piece: DataFrame) -> Snapshot:
        new_requests_df = filter_new_keys(snapshot, "served_requests", piece)
        appends = {"served_requests": new_requests_df.select("seq").distinct()}
        return apply_requests(
            snapshot.write(appended=appends), new_requests_df
        ).snapshot

    writes_df = request_log.filter(matches_route(*WRITE_ROUTES))
    return publish_micro_batches(writes_df, folder, "writes", process_batch, every)


def answer_lookups(
    request_log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Resolve each contact lookup as of its log position and append it to ``lookup_answers``.

    The directory tables are not modified. The latest write per email is tracked separately in
    ``latest_writes``.
    """
    contact_requests_df = request_log.filter(
        matches_route("get_contact", *CONTACT_ROUTES)
    )
    return publish_micro_batches(
        contact_requests_df, folder, "lookups", _answer_micro_batch, every
    )


def _answer_micro_batch(snapshot: Snapshot, piece: DataFrame) -> Snapshot:
    evaluated_df = evaluate_requests(piece, snapshot.directory, CONTACT_ROUTES)
    new_df = filter_accepted(evaluated_df).select("email", "seq", *CONTACT_VALUES)
    previous_df = snapshot.table("latest_writes", or_empty=new_df.schema)

    lookups_df = deduplicate_requests(piece, ["get_contact"], "seq", "param")
    lookups_df = filter_new_keys(snapshot, "lookup_answers", lookups_df)
    answers_df = lookup_contacts_as_of(
        lookups_df, snapshot.directory, union_by_name([new_df, previous_df])
    )

    # A micro-batch may redeliver an old write, so include the stored one when picking the latest.
    emails_df = new_df.select("email").distinct()
    last_write = max_by(struct("seq", *CONTACT_VALUES), "seq").alias("last")
    latest_df = (
        union_by_name([new_df, previous_df.join(emails_df, "email", "left_semi")])
        .groupBy("email")
        .agg(last_write)
    )
    patches = {"latest_writes": Patch(latest_df.select("email", "last.*"), ["email"])}
    return snapshot.write(
        appended={"lookup_answers": answers_df}, patches=patches
    ).publish()
