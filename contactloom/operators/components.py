"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour that ranks first in a new pseudo-random order,
then rewrites the edges between the merged nodes. The graph shrinks by a constant factor each time,
so a path of any length takes a logarithmic number of iterations, and finished components drop out
immediately. Each task first contracts its local edges, which saves the final iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from contactloom.operators.combine import join_skewed
from contactloom.operators.scratch import materialize

# Maximum number of Arrow batches of edges that a task buffers at a time.
_MAX_BUFFERED_BATCHES = 200


def edges_from_shared_keys(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a key as a star graph, with one edge per node instead of all pairs."""
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    with_hubs = join_skewed(df, hubs.filter(col("hub") < col("last")), keys)
    return with_hubs.filter(col(node_col) != col("hub")).select(node_col, "hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of an undirected graph, given as two columns of non-null bigint ids.

    Returns ``node``, ``component`` (the component's smallest node id) and ``size`` for every node
    that is connected to another node.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = []
    for iteration in count():
        stars = materialize(
            _build_local_stars(edges.filter("a != b").distinct(), iteration), "stars"
        )
        if leader_mappings and stars.isEmpty():
            break
        min_rank_root = min_by("root", struct(xxhash64(lit(iteration), "root"), "root"))
        leader_mapping = materialize(
            stars.groupBy("node").agg(min_rank_root.alias("leader")), "leaders"
        )
        leader_mappings.append(leader_mapping)
        edges = (
            stars.join(leader_mapping.toDF("node", "a"), "node")
            .join(leader_mapping.toDF("root", "b"), "root")
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        )

    labels = leader_mappings.pop()
    for leader_mapping in reversed(leader_mappings):
        propagated = leader_mapping.join(
            labels.toDF("leader", "later"), "leader", "left"
        )
        leader = coalesce("later", "leader").alias("leader")
        labels = materialize(propagated.select("node", leader), "labels")
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(labels, component_stats, ["leader"]).select(
        "node", "component", "size"
    )


def _build_local_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked ``root`` reachable through the edges its task has buffered."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            a, b, rank_a, rank_b = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            rank_order = np.argsort(np.r_[rank_a, rank_b][first_indices], kind="stable")
            nodes = nodes[rank_order]
            endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

            root = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch({"node": nodes, "root": nodes[root]})

    ranks = (
        xxhash64(lit(iteration), endpoint).alias(f"rank_{endpoint}")
        for endpoint in ("a", "b")
    )
    return edges.select("a", "b", *ranks).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )
