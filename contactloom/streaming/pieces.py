"""Exactly-once publishing of streaming micro-batches.

After a restart, Spark replays the last incomplete micro-batch. The last applied batch ID is
committed in the same manifest as its output, so a batch that was already applied is skipped.
"""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from contactloom.operators.scratch import materialize, new_scratch_path, scratch_scope
from contactloom.sources.filesystem import Location
from contactloom.sources.snapshots import Patch, Snapshot, open_tables

# Retention window: a reader has this many micro-batches to finish with the version it opened.
VERSIONS_KEPT = 10


def publish_micro_batches(
    stream: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[Snapshot, DataFrame], Snapshot],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the latest snapshot and each micro-batch.

    ``process_batch`` must publish once, from the given snapshot, and return the result. ``every``
    is the trigger interval, such as ``"1 minute"``; without it the query processes all available
    data and stops. A table called ``name`` mirrors the query's state, so it is truncated whenever
    the query starts from a new checkpoint.
    """
    spark = stream.sparkSession
    checkpoint = f"{folder}/_streams/{name}"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart from zero with a new checkpoint, so progress is tracked per query ID.
        query_id = json.loads(Location(spark, f"{checkpoint}/metadata").read_text())[
            "id"
        ]
        progress_key = f"last_piece_of_{name}_{query_id}"
        with scratch_scope(spark):
            # Stateful operators must run exactly once per micro-batch, even a skipped one. Reading
            # the batch back in the caller's session also restores adaptive query execution.
            path = new_scratch_path(spark, "piece")
            batch_df.write.parquet(path)
            snapshot = open_tables(spark, folder, create=True)
            if progress_key not in snapshot.notes:
                snapshot = snapshot.emptied([name])
            if batch_id > snapshot.notes.get(progress_key, -1):
                materialized_df = spark.read.schema(batch_df.schema).parquet(path)
                process_batch(
                    snapshot.noting(**{progress_key: batch_id}), materialized_df
                ).retire(VERSIONS_KEPT)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def publish_aggregate(
    aggregate_df: DataFrame,
    folder: str,
    table: str,
    keys: list[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

    def upsert_batch(snapshot: Snapshot, updates_df: DataFrame) -> Snapshot:
        return snapshot.write(patches={table: Patch(updates_df, keys)}).publish()

    return publish_micro_batches(aggregate_df, folder, table, upsert_batch, every)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer key across its entire history.

    Streaming deduplication has no map-side combine, so each task first deduplicates locally.
    Otherwise a client that retries one request indefinitely would skew the load onto one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def filter_new_keys(
    snapshot: Snapshot, table: str, batch_df: DataFrame, key: str = "seq"
) -> DataFrame:
    """Return one row per ``key`` that is not yet in the append-only ``table``.

    Keys are expected to increase, so only rows at or above the batch's minimum key are read.
    """
    deduplicated_df = batch_df.dropDuplicates([key])
    if table not in snapshot.parts:
        return deduplicated_df
    recent_df = snapshot.table(table).filter(
        col(key) >= batch_df.agg(F.min(key)).first()[0]
    )
    return materialize(
        deduplicated_df.join(
            recent_df.join(batch_df, key, "left_semi"), key, "left_anti"
        ),
        "fresh",
    )
