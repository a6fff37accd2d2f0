"""Bulk upserts that produce the same result as applying the writes sequentially.

A DataFrame of writes has key columns, value columns and ``step``, which orders the writes and may
be of any orderable type. Writes with the same key and step must be identical. Results include these
provenance columns:

``added_in``
    the first step that wrote the key;
``written_in``
    the last step that wrote the key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, struct

# Tombstone column of a patch: true if the row deletes its key instead of upserting it.
DELETED = "_deleted"


def deduplicate_writes(
    writes_df: DataFrame, keys: Sequence[str], insert_only: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate writes to one row per key before merging them into the stored table.

    Columns in ``insert_only`` come from the key's first write, and all others from its last.
    """
    value_cols = [
        name for name in writes_df.columns if name not in (*keys, *insert_only, "step")
    ]
    deduplicated_df = writes_df.groupBy(*keys).agg(
        max_by(struct(*value_cols), "step").alias("last"),
        *(min_by(name, "step").alias(name) for name in insert_only),
        F.min("step").alias("added_in"),
        F.max("step").alias("written_in"),
    )
    return deduplicated_df.select(
        *keys, "last.*", *insert_only, "added_in", "written_in"
    )


def find_new_keys(
    stored_df: DataFrame, writes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct written keys that are not in the stored table, with ``added_in``."""
    written_keys_df = writes_df.groupBy(*keys).agg(F.min("step").alias("added_in"))
    return written_keys_df.join(stored_df, list(keys), "left_anti")


def build_tombstones(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the patch rows that delete the given keys."""
    return df.select(*keys, lit(True).alias(DELETED))
