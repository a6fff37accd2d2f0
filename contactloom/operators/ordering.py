"""Globally ordered operations that avoid moving all rows, or all rows of a key, into one task.

Rows are range-partitioned and sorted, with the partition ID stored in ``_slice``. Each partition is
processed independently, and only one summary row per partition is exchanged between them.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from contactloom.operators.combine import union_by_name
from contactloom.operators.scratch import materialize

_NUMBERS_PER_TASK = 10_000


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into range partitions, adding ``_slice`` (partition ID) and ``_tick`` (row ID).

    ``_tick`` is consecutive within a partition. Partition boundaries are sampled, so the result is
    materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": spark_partition_id(), "_tick": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols), "slices")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    single_group_df = df.withColumn("_group", lit(""))
    return add_group_row_numbers(
        single_group_df, "_group", order_by, name, {"": after}
    ).drop("_group")


def add_group_row_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    name: str,
    after: Mapping[str, int],
) -> DataFrame:
    """Add row numbers for a few groups in one pass, each starting at ``after[group] + 1``."""
    sorted_df = _range_partition_and_sort(
        df, [*([group_col] if len(after) > 1 else []), *order_by]
    )
    partition_stats = (
        sorted_df.groupBy("_slice", group_col).agg(F.min("_tick"), count("*")).collect()
    )

    num_partitions = (
        max((partition_id for partition_id, *_ in partition_stats), default=0) + 1
    )
    offsets = {key: [0] * num_partitions for key in after}
    last_row_number = dict(after)
    for partition_id, key, first_row_id, row_count in sorted(partition_stats):
        offsets[key][partition_id] = last_row_number[key] + 1 - first_row_id
        last_row_number[key] += row_count

    offset = _nested_literal(offsets, "map<string, array<bigint>>")[col(group_col)][
        col("_slice")
    ]
    return sorted_df.select(*df.columns, (col("_tick") + offset).alias(name))


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running totals per key. ``totals`` maps output names to the columns to sum.

    Nulls sort first and count as zero. Rows that tie on ``order_by`` are included in each other's
    totals and processed in one task, so ties should be rare.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    sums = {name: F.sum(coalesce(column, lit(0))) for name, column in totals.items()}
    key = struct(lit(0).alias("_any"), *keys)

    # Only the last key of a partition can continue into the next partition.
    key_totals_df = sorted_df.groupBy("_slice", key.alias("key")).agg(
        *(c.alias(n) for n, c in sums.items())
    )
    last_keys_df = key_totals_df.groupBy("_slice").agg(
        F.max(struct("key", *sums)).alias("last")
    )
    running_window = Window.partitionBy("last.key").orderBy("_slice")
    carry_out = struct(
        "last.key", *(F.sum(f"last.{n}").over(running_window).alias(n) for n in sums)
    )
    carry_df = last_keys_df.withColumn("last", carry_out).select(
        "_slice", lag("last").over(Window.orderBy("_slice")).alias("_carried")
    )

    def running_total(name: str) -> Column:
        carry_in = when(col("_carried.key") == key, col(f"_carried.{name}")).otherwise(
            0
        )
        return (
            sums[name].over(Window.partitionBy("_slice", *keys).orderBy(*order_by))
            + carry_in
        )

    joined_df = sorted_df.join(broadcast(carry_df), "_slice")
    return joined_df.select(
        *df.columns, *(running_total(name).alias(name) for name in sums)
    )


def add_rank_at_arrival(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    arrival_col: str,
    name: str,
) -> DataFrame:
    """Add each row's rank by ``order_by`` among rows with the same key that arrived no later.

    As in a Fenwick tree, the positions before a row split into one block per set bit of its own
    position. A running total per block then counts them, using ``log(n)`` entries per row.
    """
    indexed_df = add_running_totals(
        df.withColumn("_one", lit(1)), order_by, {"_place": "_one"}, keys
    )
    indexed_df = materialize(
        indexed_df.withColumn("_place", col("_place") - 1), "places"
    )
    num_bits = (indexed_df.agg(F.max("_place")).first()[0] or 1).bit_length()
    entries_df = indexed_df.select(
        *keys,
        arrival_col,
        "_place",
        explode(sequence(lit(0), lit(num_bits - 1))).alias("_bit"),
    ).selectExpr(
        "*",
        "_place >> _bit + 1 AS _block",
        "1 - getbit(_place, _bit) AS _in_lower_half",
    )
    block_keys = [*keys, "_bit", "_block"]
    counts_df = add_running_totals(
        entries_df, [arrival_col, "_place"], {"_lower": "_in_lower_half"}, block_keys
    )
    preceding_count = F.sum(col("_lower") * (1 - col("_in_lower_half")))
    ranks_df = counts_df.groupBy(*keys, "_place").agg((preceding_count + 1).alias(name))
    return indexed_df.join(ranks_df, [*keys, "_place"]).select(*df.columns, name)


def expand_ranges(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row over the range ``[first, last]``, splitting long ranges across tasks."""
    start = col("_start")
    end = col("_end")
    last = last.cast("long")
    chunk_starts = when(first <= last, sequence(first, last, lit(_NUMBERS_PER_TASK)))
    return (
        df.withColumns({"_end": last, "_start": explode(chunk_starts)})
        .repartition(xxhash64("_start", *df.columns))
        .withColumn(
            name, explode(sequence(start, least(start + _NUMBERS_PER_TASK - 1, end)))
        )
        .drop("_start", "_end")
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal as a single expression, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def join_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str,
) -> DataFrame:
    """Join each probe row to the latest preceding event with its key, as the struct ``name``.

    The struct is null if there is no such event. Events must have a key, and an event with a null
    ``order_col`` precedes all rows. Events with the same key and ``order_col`` must be identical.
    """
    event = col(name)
    timeline_df = union_by_name(
        [probes_df, events_df.select(*keys, order_col, struct("*").alias(name))]
    )
    sorted_df = _range_partition_and_sort(
        timeline_df.withColumn("_is_event", event.isNotNull()),
        [*keys, order_col, "_is_event"],
    )

    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = (
        sorted_df.groupBy("_slice")
        .agg(max_by(event, when(col("_is_event"), col("_tick"))).alias(name))
        .select(
            "_slice",
            F.last(event, ignorenulls=True).over(preceding_window).alias("_carried"),
        )
    )
    partition_window = Window.partitionBy("_slice", *keys).orderBy("_tick")
    carried_keys = struct(*(f"_carried.{key}" for key in keys))
    carried_event = when(carried_keys == struct(*keys), col("_carried"))
    return (
        sorted_df.withColumn(
            name, F.last(event, ignorenulls=True).over(partition_window)
        )
        .filter(~col("_is_event"))
        .join(broadcast(carry_df), "_slice")
        .select(*probes_df.columns, coalesce(event, carried_event).alias(name))
    )
