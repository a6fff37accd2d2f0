"""DataFrame helpers for processing documents in Python tasks and checkpointing between steps."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contactloom.operators.scratch import materialize

CHUNK_BYTES = 1 << 19

Columns = Sequence[pa.Array | np.ndarray | list]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return docs.where("doc_id IS NOT NULL").select(col("doc_id").cast("bigint"), "text")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files that produced it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving column order."""
    excluded_ids = checkpoint_step(excluded_docs.select("doc_id"), "unwanted")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def alias_passthrough_columns(docs: DataFrame, source: str = "text") -> DataFrame:
    """Alias all columns except ``doc_id`` and ``source`` by position to avoid name collisions."""
    aliases = (
        name if name in ("doc_id", source) else f"_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*aliases)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about ``size`` bytes or elements in column ``by``.

    Task memory then scales with the chunk size and the longest document, not the partition size.
    """
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        lengths = length_func(batch[by]).fill_null(0).to_numpy() + 1
        chunk_ids = (np.cumsum(lengths) - lengths) // size
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays in ``schema_ddl`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), arrow_schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def map_chunks(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Columns],
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of documents to zero or more output rows."""
    return map_partitions(
        docs, schema_ddl, lambda batches: map(func, iter_chunks(batches, size))
    )


def add_computed_columns(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Columns],
    lookup_df: DataFrame | None = None,
    size: int = CHUNK_BYTES,
    source: str = "text",
) -> DataFrame:
    """Add or replace columns by applying ``func`` to each chunk, producing one value per row.

    ``func`` may read ``doc_id``, the ``source`` column, and the columns of ``lookup_df``, which
    must have at most one row per ``doc_id``.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    df = alias_passthrough_columns(docs, source)
    passthrough_fields = {
        n: f
        for n, f in zip(df.columns, docs.schema)
        if f.name.lower() not in added_schema.names
    }
    passthrough_names = list(passthrough_fields)
    added_arrow_schema = to_arrow_schema(added_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size, source):
            computed = pa.record_batch(list(func(chunk)), added_arrow_schema)
            arrays = chunk.select(passthrough_names).columns + computed.columns
            yield pa.record_batch(arrays, passthrough_names + added_arrow_schema.names)

    if lookup_df is not None:
        df = df.join(lookup_df, "doc_id", "left")
    return df.mapInArrow(
        append_columns, StructType([*passthrough_fields.values(), *added_schema])
    )
