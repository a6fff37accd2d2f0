"""Replay stored input through a streaming job, to rebuild its tables or to test it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from contactloom.operators.scratch import new_scratch_path, scratch_scope
from contactloom.sources.inputs import stream_input
from contactloom.sources.snapshots import Snapshot, open_tables

StreamJob = Callable[[DataFrame, str], StreamingQuery]


def split_into_micro_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split into roughly equal batches by ascending ``order_col``, which must be non-null."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(percentile_approx(order_col, fractions)).first()[0] or []
    bounds = sorted(set(quantiles[:-1]))
    lower_filters = [lit(True), *(order_col > bound for bound in bounds)]
    upper_filters = [*(order_col <= bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay_stream(
    job: StreamJob, snapshot: Snapshot, name: str, batches: list[DataFrame]
) -> Snapshot:
    """Run the job over batches of the named input and return the final snapshot.

    The job stops after each batch and restarts from its checkpoint.
    """
    spark = snapshot.spark
    folder = snapshot.publish().folder
    with scratch_scope(spark):
        input_path = new_scratch_path(spark, "inbox")
        for batch_df in batches:
            batch_df.write.parquet(input_path, mode="append")
            job(stream_input(spark, input_path, name), folder).awaitTermination()
    return open_tables(spark, folder)
