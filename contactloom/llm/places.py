"""Compare keys across all occurrences in a corpus without collecting the occurrences of any key.

Each task first runs a map-side combine over a few megabytes of its own text. Occurrences resolved
locally are partitioned by document, and only one representative is partitioned by key, so a key
found in a third of all documents does not cause skew. The rest are sorted by key and filtered in a
streaming pass.

An occurrence's partition therefore depends on the documents read along with it. A task retried
after executor loss must choose the same partitions, so the input order has to be deterministic:
read from files, or sorted within partitions.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, when

from contactloom.llm.arrays import run_start_mask
from contactloom.llm.frames import Columns, iter_chunks, map_partitions

# Returns the key columns, doc_id and position of all occurrences in a chunk, as 64-bit integers.
OccurrenceFinder = Callable[[pa.RecordBatch], Sequence[np.ndarray]]

_CHUNK_BYTES = 1 << 17
_CHUNKS_COMBINED = 48


def find_repeated_occurrences(docs: DataFrame, finder: OccurrenceFinder) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``position`` for every occurrence of a duplicated key.

    An occurrence may be returned more than once.
    """

    def has_duplicate_key(run_starts: np.ndarray, _: np.ndarray) -> np.ndarray:
        return ~(run_starts & np.roll(run_starts, -1))

    return _filter_occurrences(docs, finder, ["key"], ["key"], has_duplicate_key)


def later_places(docs: DataFrame, finder: OccurrenceFinder) -> DataFrame:
    """Return occurrences whose 128-bit (``key``, ``check``) also appears under a smaller id."""

    def has_earlier_doc(run_starts: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(run_starts))[
                run_starts.cumsum() - 1
            ]
        )

    return _filter_occurrences(
        docs, finder, ["key", "check"], ["key", "check", "doc_id"], has_earlier_doc
    )


def collect_per_document(df: DataFrame, output_col: str, *columns: str) -> DataFrame:
    """Collect each document's rows into an array, whose size is bounded by the document length."""
    element = struct(*columns) if len(columns) > 1 else col(columns[0])
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(element).alias(output_col))
    )


def _filter_occurrences(
    docs: DataFrame,
    finder: OccurrenceFinder,
    key_cols: list[str],
    sort_cols: list[str],
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Filter occurrences by ``predicate``, which takes a mask of key-run starts and the doc ids."""
    schema = ", ".join(f"{name} bigint" for name in [*key_cols, "doc_id", "position"])

    def combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_results = map(finder, iter_chunks(batches, _CHUNK_BYTES))
        while parts := list(islice(chunk_results, _CHUNKS_COMBINED)):
            occurrences = [
                np.concatenate(column).view(np.int64) for column in zip(*parts)
            ]
            order = np.argsort(occurrences[0])
            run_starts = run_start_mask(*(column[order] for column in occurrences[:-2]))
            is_resolved, is_representative = np.empty((2, len(order)), bool)
            is_resolved[order], is_representative[order] = (
                predicate(run_starts, occurrences[-2][order]),
                run_starts,
            )
            for mask, flag in (
                (is_resolved, True),
                (is_representative | ~is_resolved, False),
            ):
                yield *(column[mask] for column in occurrences), np.full(
                    mask.sum(), flag
                )

    def filter_sorted_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = np.empty((len(key_cols) + 3, 0), np.int64)
        for batch in batches:
            occurrences = np.hstack(
                [carryover, [c.to_numpy(zero_copy_only=False) for c in batch.columns]]
            )
            run_starts = run_start_mask(*occurrences[:-3])
            yield occurrences[:-1].compress(
                predicate(run_starts, occurrences[-3]) | (occurrences[-1] > 0), axis=1
            )
            carryover = occurrences[:, np.flatnonzero(run_starts)[-1:]]

    combined = map_partitions(docs, f"{schema}, settled boolean", combine_locally)
    partition_key = when(col("settled"), col("doc_id")).otherwise(col("key"))
    return map_partitions(
        combined.repartition(partition_key).sortWithinPartitions(*sort_cols),
        schema,
        filter_sorted_partition,
    )
