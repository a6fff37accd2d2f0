"""Apply logged write requests to the directory in bulk."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from contactloom.jobs.publishing import publish_merge
from contactloom.operators.combine import union_by_name
from contactloom.plans.loads import prepare_load
from contactloom.plans.merge import Merge
from contactloom.plans.requests import (
    CONTACT_ROUTES,
    WRITE_ROUTES,
    evaluate_requests,
    filter_rejected,
    build_request_changes,
    with_natural_keys,
)
from contactloom.plans.views import NATURAL_KEYS
from contactloom.sources.snapshots import Snapshot


@dataclass(frozen=True)
class AppliedRequests:
    """The published snapshot, the outcome of each request, and the merge that was applied."""

    snapshot: Snapshot
    decided: DataFrame
    merge: Merge

    def answers(self, table_name: str) -> DataFrame:
        """Return each request with the id of the row it references in ``table_name``.

        ``created`` is true only for the request that inserted the row.
        """
        ids_df = self.merge.ids(table_name)
        joined_df = with_natural_keys(self.decided).join(
            ids_df, NATURAL_KEYS[table_name], "left"
        )
        return joined_df.withColumn("created", col("added_in").eqNullSafe(col("seq")))


def apply_requests(
    snapshot: Snapshot,
    requests_df: DataFrame,
    routes: Collection[str] = tuple(WRITE_ROUTES),
) -> AppliedRequests:
    """Apply the requests for the given routes, as if processing each ``seq`` once and in order.

    Rejected requests are appended to the ``rejected_requests`` table with their reasons.
    """
    evaluated_df = evaluate_requests(requests_df, snapshot.directory, routes)
    merge = Merge(snapshot.directory, build_request_changes(evaluated_df, routes))
    published = publish_merge(
        snapshot, merge, logs={"rejected_requests": filter_rejected(evaluated_df)}
    )
    return AppliedRequests(published, evaluated_df, merge)


def apply_in_time_order(
    snapshot: Snapshot, staged_df: DataFrame, requests_df: DataFrame
) -> tuple[Snapshot, Merge]:
    """Upsert contacts from staged batches and requests, interleaved by timestamp.

    The merge's steps are structs of ``at``, ``writer`` and ``no``, so timestamp ties are broken by
    ordering loads before requests, then by ascending batch or sequence number.
    """
    evaluated_df = evaluate_requests(requests_df, snapshot.directory, CONTACT_ROUTES)
    changes_by_writer = {
        "load": prepare_load(staged_df).changes(["contacts"])["contacts"],
        "request": build_request_changes(evaluated_df, CONTACT_ROUTES)["contacts"],
    }
    written_at = col("written_at").alias("at")
    step_no = col("step").alias("no")
    writes_df = union_by_name(
        df.withColumn("step", struct(written_at, lit(writer).alias("writer"), step_no))
        for writer, df in changes_by_writer.items()
    )
    changes = {
        "companies": writes_df.select("company", "step").dropna(),
        "departments": writes_df.select("department", "step").dropna(),
        "contacts": writes_df,
    }
    merge = Merge(snapshot.directory, changes)
    return (
        publish_merge(
            snapshot, merge, logs={"rejected_requests": filter_rejected(evaluated_df)}
        ),
        merge,
    )
