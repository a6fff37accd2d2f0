"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from xxhash import xxh64_intdigest

from contactloom.llm.arrays import to_byte_strings
from contactloom.llm.frames import (
    Columns,
    add_computed_columns,
    checkpoint_step,
    exclude_docs,
)
from contactloom.llm.hamming_trie import SUBTREE_SIZE, find_hamming_pairs
from contactloom.operators.combine import join_skewed
from contactloom.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint: the bits set in over half of the shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles all count. A text
    shorter than one shingle is treated as a single shingle, and a text without words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint ``fingerprint`` column with the SimHash of each text."""

    def compute_fingerprints(chunk: pa.RecordBatch) -> Columns:
        return [
            [simhash(text, shingle_words) for text in to_byte_strings(chunk["text"])]
        ]

    return add_computed_columns(docs, "fingerprint bigint", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the join, so its
    cost does not depend on the number of exact copies. Null and blank texts form one group. A row
    with a null id adds no edges and has no component; rows with duplicate ids are each grouped by
    their own text.
    """
    fingerprints = add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = checkpoint_step(fingerprints, "fingerprints")
    with_id = fingerprints.filter("doc_id IS NOT NULL")
    distinct = checkpoint_step(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "firsts"
    )

    edges = find_hamming_pairs(
        distinct.select("fingerprint"), max_distance, subtree_size
    )
    components = connected_components(edges.select("a", "b"))
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    canonical_ids = members.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_by_fingerprint = join_skewed(
        members, canonical_ids, ["component"]
    ).select("fingerprint", "leader")

    groups = distinct.join(canonical_by_fingerprint, "fingerprint", "left")
    assignments = join_skewed(fingerprints, groups, ["fingerprint"], "left")
    component_id = when(col("doc_id").isNotNull(), coalesce("leader", "first"))
    return assignments.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_docs(docs, groups.filter("doc_id != component_id"))
