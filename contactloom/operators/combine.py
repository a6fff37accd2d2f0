"""Query plan helpers for empty tables, unions, repartitioning and skewed joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit
from pyspark.sql.types import StructType

# Target number of rows for one task to sort or hash, when the row count is known.
ROWS_PER_TASK = 500_000


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all shuffle partitions, even for small inputs, as each row will fan out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``row_count`` rows.

    Adaptive query execution (AQE) coalesces partitions by compressed size, which can put millions
    of narrow rows in one task. An explicit partition count prevents that, including on the other
    side of a join on the same keys. Inputs that fit in one task are left to AQE.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min_partitions, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )


def prevent_inlining(df: DataFrame, column: str) -> DataFrame:
    """Prevent the optimizer from inlining an expensive column expression into downstream filters."""
    return df.withColumn(column, explode(array(column)))


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Grouping by the join keys,
    before or after the join, breaks that. Adding the key hash as an extra join key gives the join
    its own shuffles, so a hot key is always split. Placing it first also speeds up sorting by wide
    keys.
    """
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join ``df`` to a table with one row per group, whose ``size`` column holds the row count.

    Large groups are known up front and broadcast, so their rows need no shuffle. Only groups with
    over 0.1% of the rows qualify, which keeps the broadcast below 1,000 rows.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large_groups = broadcast(groups.filter(col(size) * 1000 > total))
    remaining_df = df.join(large_groups, list(keys), "left_anti")
    return union_by_name(
        [df.join(large_groups, list(keys)), join_skewed(remaining_df, groups, keys)]
    )
