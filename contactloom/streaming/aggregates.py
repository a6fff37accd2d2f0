"""Streaming aggregations whose results do not depend on arrival order.

None of them sets a watermark, because late rows must not be dropped. State therefore grows with
the number of keys and should use the RocksDB state store, which ``build_session`` configures.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from contactloom.operators.combine import union_by_name
from contactloom.plans.requests import (
    CONTACT_ROUTES,
    WRITE_ROUTES,
    validate_fields,
    matches_route,
    stateless_rejection_reason,
)
from contactloom.plans.survivors import (
    clean_rows,
    select_best_candidates,
    build_ranking_struct,
)
from contactloom.plans.views import CONTACT_VALUES
from contactloom.sources.snapshots import Patch, Snapshot
from contactloom.streaming.pieces import (
    deduplicate_stream,
    publish_aggregate,
    publish_micro_batches,
)

# A request is late if it is received more than this long after it was sent.
WATERMARK_DELAY = "1 HOUR"

_HOUR_IN_MICROS = 3_600_000_000


def _deduplicate_and_validate(
    request_log: DataFrame, routes: Collection[str]
) -> DataFrame:
    return validate_fields(
        deduplicate_stream(request_log.filter(matches_route(*routes)), "seq"), routes
    )


def track_requested_contacts(
    request_log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``requested_contacts``: the latest accepted request per email, by ``seq``."""
    contact_struct = struct(
        *CONTACT_VALUES,
        col("seq").alias("last_seq"),
        col("received_at").alias("updated_at"),
    )
    latest_df = (
        _deduplicate_and_validate(request_log, CONTACT_ROUTES)
        .filter(stateless_rejection_reason().isNull())
        .groupBy("email")
        .agg(max_by(contact_struct, "seq").alias("last"), count("*").alias("requests"))
        .select("email", "last.*", "requests")
    )
    return publish_aggregate(latest_df, folder, "requested_contacts", ["email"], every)


def track_hourly_traffic(
    request_log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_traffic``: total, invalid and late requests per UTC hour and write route."""
    micros = unix_micros(coalesce("sent_at", "received_at"))
    hour_start = timestamp_micros(micros - pmod(micros, lit(_HOUR_IN_MICROS)))
    is_late = col("received_at") > col("sent_at") + expr(f"INTERVAL {WATERMARK_DELAY}")
    counts_df = (
        _deduplicate_and_validate(request_log, WRITE_ROUTES)
        .groupBy(hour_start.alias("hour_start"), "route")
        .agg(
            count("*").alias("requests"),
            count("bad_fields").alias("invalid"),
            count_if(is_late).alias("late"),
        )
        .withColumn("invalid_share", col("invalid") / col("requests"))
    )
    return publish_aggregate(
        counts_df, folder, "hourly_traffic", ["hour_start", "route"], every
    )


def track_survivors(
    staged: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``survivors``: the top-ranked row per email, treating the stream as one batch.

    State holds a count and the top-ranked row per email and department, plus a total per email.
    """
    cleaned_df = clean_rows(staged)
    candidates_df = cleaned_df.select(
        "email_key", "dept_key", build_ranking_struct().alias("ranked")
    )
    totals_df = cleaned_df.select("email_key", lit(True).alias("is_total"))
    aggregated_df = (
        union_by_name([candidates_df, totals_df])
        .groupBy("email_key", "dept_key", "is_total")
        .agg(count("*").alias("dept_count"), F.min("ranked").alias("best"))
    )
    return publish_micro_batches(
        aggregated_df, folder, "survivors", _update_survivors, every
    )


def _update_survivors(snapshot: Snapshot, changed: DataFrame) -> Snapshot:
    """Re-rank the current survivors against the departments with new rows, and upsert the result.

    An unchanged department cannot outrank a survivor that it previously ranked below. The maximum
    count for an email is its total row count.
    """
    total_rows = F.max("dept_count")
    current_df = snapshot.table(
        "survivors", or_empty=select_best_candidates(changed, total_rows).schema
    )
    affected_df = (
        current_df.join(changed.filter("is_total"), "email_key", "left_semi")
        .withColumn("department", coalesce("department", "dept_key"))
        .select(
            "email_key", "dept_key", "dept_count", build_ranking_struct().alias("best")
        )
    )
    survivors_df = select_best_candidates(
        union_by_name([changed, affected_df]), total_rows
    )
    return snapshot.write(
        patches={"survivors": Patch(survivors_df, ["email_key"])}
    ).publish()
