"""Find all pairs of 64-bit fingerprints within a Hamming distance by self-joining a binary trie.

Pairs of nodes are traversed together while accumulating their Hamming distance, and a pair is
pruned as soon as it exceeds the maximum. The top of the trie is traversed with Spark joins, four
bits at a time, until it is partitioned into subtrees of bounded size, regardless of data skew. A
task then searches each remaining pair of subtrees bit by bit.
"""

from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit

from contactloom.llm.arrays import run_start_mask
from contactloom.llm.frames import Columns, map_partitions, checkpoint_step
from contactloom.operators.combine import union_by_name

SUBTREE_SIZE = 1 << 14

_BITS_PER_JOIN = 4


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return each pair ``a``, ``b`` within ``max_distance`` once, with its ``distance``.

    ``fingerprints`` must have a single column of distinct bigints.
    """
    if max_distance < 0 or subtree_size < 1:
        raise ValueError(
            "budget must not be negative, and subtree_size must be at least 1"
        )
    subtrees, max_depth = _partition_into_subtrees(
        fingerprints.toDF("fingerprint"), subtree_size
    )

    root = _bit_prefix("prefix", 0)
    pairs = subtrees.select(root.alias("a"), root.alias("b")).distinct()
    for depth in range(_BITS_PER_JOIN, max_depth + 1, _BITS_PER_JOIN):
        # A subtree rooted above this depth is its own only child, with no more bits to compare.
        children = subtrees.select(
            _bit_prefix("prefix", depth - _BITS_PER_JOIN),
            _bit_prefix("prefix", depth),
            _bit_prefix("mask", depth),
        ).distinct()
        prefix_distance = expr("bit_count((child_a ^ child_b) & mask_a & mask_b)")
        pairs = (
            pairs.join(children.toDF("a", "child_a", "mask_a"), "a")
            .join(children.toDF("b", "child_b", "mask_b"), "b")
            .filter(
                (col("child_a") <= col("child_b")) & (prefix_distance <= max_distance)
            )
            .selectExpr("child_a AS a", "child_b AS b")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield search_subtree_pair(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )

    members = subtrees.select("prefix", "members")
    subtree_pairs = pairs.join(members.toDF("a", "left"), "a").join(
        members.toDF("b", "right"), "b"
    )
    return map_partitions(
        subtree_pairs, "a bigint, b bigint, distance int", search_partition
    )


def search_subtree_pair(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Columns:
    """Find pairs within ``max_distance`` across two subtrees, or inside one if they are the same."""
    left = np.sort(left.view(np.uint64))
    right = np.sort(right.view(np.uint64))
    is_self_join = left[0] == right[0]
    a = np.zeros(1, np.int32)
    b = np.zeros(1, np.int32)
    distances = np.zeros(1, np.int8)
    for level_a, level_b in zip(_iter_trie_levels(left), _iter_trie_levels(right)):
        children_a = level_a.take(a, axis=1)
        children_b = level_b.take(b, axis=1)
        candidates = []
        for bit_a, bit_b in product((0, 1), repeat=2):
            a = children_a[bit_a]
            b = children_b[bit_b]
            child_distances = distances + (bit_a != bit_b)
            valid = np.flatnonzero(
                (a >= 0)
                & (b >= (a if is_self_join else 0))
                & (child_distances <= max_distance)
            )
            candidates.append((a[valid], b[valid], child_distances[valid]))
        a, b, distances = map(np.concatenate, zip(*candidates))
        if not len(a):
            break
    is_distinct = distances > 0
    return (
        left[a[is_distinct]].view(np.int64),
        right[b[is_distinct]].view(np.int64),
        distances[is_distinct],
    )


def _iter_trie_levels(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each node's 0-child and 1-child (-1 if absent) per level of the trie over sorted keys."""
    node_ids = np.zeros(len(keys), np.int32)
    for shift in reversed(range(64)):
        prefixes = keys >> shift
        child_ids = run_start_mask(prefixes).cumsum(dtype=np.int32) - 1
        children = np.full((2, node_ids[-1] + 1), -1, np.int32)
        children[(prefixes & 1).view(np.int64), node_ids] = child_ids
        yield children
        node_ids = child_ids


def _bit_prefix(column: str | Column, num_bits: int) -> Column:
    value = col(column) if isinstance(column, str) else column
    return value.bitwiseAND(lit(-1 << 64 - num_bits if num_bits else 0).cast("bigint"))


def _partition_into_subtrees(
    fingerprints: DataFrame, max_size: int
) -> tuple[DataFrame, int]:
    """Return each subtree's ``prefix``, ``mask`` and ``members``, and the maximum prefix length."""
    assigned_dfs = []
    for depth in count(_BITS_PER_JOIN, _BITS_PER_JOIN):
        prefixed = fingerprints.withColumns(
            {
                "prefix": _bit_prefix("fingerprint", depth),
                "mask": _bit_prefix(lit(-1), depth),
            }
        )
        prefix_counts = prefixed.groupBy("prefix").count()
        oversized = checkpoint_step(
            prefix_counts.filter(col("count") > max_size).select("prefix"), "crowded"
        )
        if oversized.isEmpty():
            members = collect_list("fingerprint").alias("members")
            subtrees = (
                union_by_name([*assigned_dfs, prefixed])
                .groupBy("prefix", "mask")
                .agg(members)
            )
            return checkpoint_step(subtrees, "subtrees"), depth
        assigned_dfs.append(prefixed.join(oversized, "prefix", "left_anti"))
        fingerprints = prefixed.join(oversized, "prefix", "left_semi")
