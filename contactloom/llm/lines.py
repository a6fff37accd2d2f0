"""Remove boilerplate lines using an index that supports document inserts and deletes.

The index stores the exact document frequency of each line. Lines frequent enough to be removed are
also stored in sharded cuckoo filters, which let other lines skip the join with the counts. A line
is inserted into its filter when its count reaches the threshold, and deleted when the count drops
below it. Deleting documents therefore undoes their effect on all others, at any later time.

An update writes only the new documents' references, the affected counts, and the filters. The
shard count grows with the number of frequent lines, so the filter each task loads stays small.
"""

import json
import math
import struct
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    nullif,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from contactloom.llm.arrays import to_byte_strings, run_start_mask
from contactloom.llm.cuckoo import CuckooFilter, FilterFullError
from contactloom.llm.frames import (
    Columns,
    add_computed_columns,
    select_docs_with_id,
    map_chunks,
    map_partitions,
    checkpoint_step,
    alias_passthrough_columns,
    get_shuffle_partitions,
)
from contactloom.llm.places import collect_per_document
from contactloom.operators.combine import empty_table, join_skewed, union_by_name
from contactloom.sources.filesystem import Location

MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINES_PER_SHARD = 1 << 18

# The two halves of a line's 128-bit hash. The first selects its shard, the second its filter slot.
_LINE_KEY = ["key", "check"]
_TABLE_SCHEMAS = {
    "references": "doc_id bigint, key bigint, check bigint",
    "counts": "key bigint, check bigint, n_documents bigint, keeper bigint",
    "filters": "shard bigint, slots binary",
}
# Replicate each filter this many times and salt the lookups, so very common lines cause less skew.
_REPLICAS = 64


@dataclass(frozen=True)
class BoilerplateRule:
    """Boilerplate is any line of ``min_chars`` or more code points in ``min_documents`` or more docs.

    Lines are compared after stripping ASCII whitespace from both ends and lowercasing A-Z.
    """

    min_chars: int
    min_documents: int
    shards: int
    lines_per_shard: int = LINES_PER_SHARD

    def digest(self, line: bytes) -> bytes | None:
        stripped = line.strip()
        if (
            len(stripped) >= 4 * self.min_chars
            or len(stripped.decode(errors="replace")) >= self.min_chars
        ):
            return xxh3_128_digest(stripped.lower())
        return None

    def references(self, chunk: pa.RecordBatch) -> Columns:
        """Pair each document id with the key of each distinct line that meets ``min_chars``."""
        texts = to_byte_strings(chunk["text"])
        digests = [
            sorted(set(map(self.digest, text.split(b"\n"))) - {None}) for text in texts
        ]
        keys = np.frombuffer(b"".join(map(b"".join, digests)), "<i8").reshape(-1, 2)
        return np.repeat(chunk["doc_id"].to_numpy(), list(map(len, digests))), *keys.T

    def rewrite(self, chunk: pa.RecordBatch) -> Columns:
        """Return each text's line count, dropped line count, and text without the dropped lines."""
        rows = []
        for text, keys in zip(
            to_byte_strings(chunk["text"]), chunk["lost"].to_pylist()
        ):
            kept_lines = lines = text.split(b"\n")
            if drop_digests := {
                struct.pack("<2q", key["key"], key["check"]) for key in keys or ()
            }:
                kept_lines = [
                    line for line in lines if self.digest(line) not in drop_digests
                ]
            rows.append(
                (len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines))
            )
        return [list(column) for column in zip(*rows)]


@dataclass(frozen=True)
class LineIndex:
    """An immutable index: ``insert`` and ``delete`` return a new one, and the old one stays valid.

    ``references`` maps documents to their lines. ``counts`` stores each line's document frequency
    and its ``keeper``, the largest id among those documents. ``filters`` has one row per shard.
    Rows that share an id count as one document with all of their lines; null ids are ignored.
    """

    rule: BoilerplateRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = MIN_CHARS,
        min_documents: int = MIN_DOCUMENTS,
        shards: int | None = None,
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> "LineIndex":
        """Index a corpus. ``shards`` defaults to the session's number of shuffle partitions.

        The index is resharded whenever the shards would average over ``lines_per_shard`` frequent
        lines, at build time or after an insert. Results do not depend on the shard count.
        """
        if min_documents < 1 or lines_per_shard < 1:
            raise ValueError("min_documents and lines_per_shard must be at least 1")
        shards = shards or get_shuffle_partitions(docs)
        rule = BoilerplateRule(min_chars, min_documents, shards, lines_per_shard)
        schemas = map(StructType.fromDDL, _TABLE_SCHEMAS.values())
        empty_index = cls(
            rule, *(empty_table(docs.sparkSession, schema) for schema in schemas)
        )
        return empty_index._changed(
            empty_index.references, empty_index._references_of(docs)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        rule = BoilerplateRule(
            **json.loads(Location(spark, f"{path}/rule.json").read_text())
        )
        tables = (
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        )
        return cls(rule, *tables)

    def save(self, path: str) -> None:
        """Write the index, with all updates applied, to a directory that must not exist yet."""
        spark = self.counts.sparkSession
        Location(spark, path).require_unused()
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        Location(spark, f"{path}/rule.json").create_text(json.dumps(asdict(self.rule)))

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents, replacing any indexed document with the same id."""
        return self._changed(_distinct_doc_ids(docs), self._references_of(docs))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete the documents with these ``doc_id`` values. Unknown ids are ignored."""
        return self._changed(_distinct_doc_ids(docs), self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept``: the text without its boilerplate lines.

        A boilerplate line is retained only in its ``keeper`` document, including any repeats there.
        Texts are split and joined on line feeds, so a null or empty text is one empty line. Rows
        with a null id keep all of their lines.
        """
        boilerplate = join_skewed(
            self._probe(self._lines_of(docs)), self._frequent(), _LINE_KEY
        )
        lines_to_drop = collect_per_document(
            boilerplate.filter("doc_id != keeper"), "lost", *_LINE_KEY
        )
        schema = "n_lines bigint, n_dropped bigint, kept string"
        return add_computed_columns(docs, schema, self.rule.rewrite, lines_to_drop)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the input columns, with ``text`` replaced by its deduplicated version."""
        rows = alias_passthrough_columns(docs)
        cleaned = self.deduplicate(rows).withColumn("text", col("kept"))
        return cleaned.select(*rows.columns).toDF(*docs.columns)

    def _lines_of(self, docs: DataFrame) -> DataFrame:
        return map_chunks(
            select_docs_with_id(docs),
            _TABLE_SCHEMAS["references"],
            self.rule.references,
        )

    def _references_of(self, docs: DataFrame) -> DataFrame:
        return checkpoint_step(self._lines_of(docs).distinct(), "references")

    def _shard(self) -> Column:
        return pmod("key", lit(self.rule.shards)).alias("shard")

    def _is_frequent(self, count_col: str) -> Column:
        return col(count_col) >= self.rule.min_documents

    def _frequent(self) -> DataFrame:
        return self.counts.filter(self._is_frequent("n_documents"))

    def _changed(self, removed_ids: DataFrame, added_refs: DataFrame) -> "LineIndex":
        removed_refs = self.references.join(removed_ids, "doc_id", "left_semi")
        retained_refs = self.references.join(removed_ids, "doc_id", "left_anti")
        deltas = (
            union_by_name(
                [
                    added_refs.toDF("came", *_LINE_KEY),
                    removed_refs.toDF("went", *_LINE_KEY),
                ]
            )
            .groupBy(*_LINE_KEY)
            .agg(
                (count("came") - count("went")).alias("delta"),
                F.max("came").alias("came"),
                F.max("went").alias("went"),
            )
            .join(self.counts, _LINE_KEY, "left")
        )
        # Recompute the keeper from the remaining documents only for lines whose keeper was removed.
        orphaned_refs = retained_refs.join(
            deltas.filter("went = keeper"), _LINE_KEY, "left_semi"
        )
        new_keepers = orphaned_refs.groupBy(*_LINE_KEY).agg(
            F.max("doc_id").alias("heir")
        )
        previous_count = coalesce("n_documents", lit(0))
        count_updates = deltas.join(new_keepers, _LINE_KEY, "left").select(
            *_LINE_KEY,
            previous_count.alias("n_before"),
            (previous_count + col("delta")).alias("n_documents"),
            greatest(nullif("keeper", "went"), "heir", "came").alias("keeper"),
        )
        count_updates = checkpoint_step(count_updates, "counts")
        upserts = count_updates.filter("n_documents > 0").drop("n_before")
        counts = self.counts.join(count_updates, _LINE_KEY, "left_anti").unionByName(
            upserts
        )
        index = replace(
            self, references=retained_refs.unionByName(added_refs), counts=counts
        )

        required_shards = math.ceil(
            index._frequent().count() / self.rule.lines_per_shard
        )
        if required_shards > self.rule.shards:
            # Allocate twice the required shards so that a growing index is rarely resharded.
            return index._resharded(2 * required_shards)
        return replace(index, filters=index._updated_filters(count_updates))

    def _resharded(self, shards: int) -> "LineIndex":
        index = replace(self, rule=replace(self.rule, shards=shards))
        return replace(
            index, filters=index._edited(self.filters.limit(0), self._frequent())
        )

    def _updated_filters(self, count_updates: DataFrame) -> DataFrame:
        """Insert and delete the lines that crossed the threshold; rebuild shards that overflow."""
        crossed_threshold = self._is_frequent("n_documents") != self._is_frequent(
            "n_before"
        )
        filters = self._edited(self.filters, count_updates.filter(crossed_threshold))
        overflowed = filters.filter("slots IS NULL")
        if overflowed.isEmpty():
            return filters
        shard_lines = (
            self._frequent()
            .select("*", self._shard())
            .join(overflowed, "shard", "left_semi")
        )
        rebuilt = self._edited(overflowed, shard_lines.drop("shard"))
        return filters.filter("slots IS NOT NULL").unionByName(rebuilt)

    def _edited(self, filters: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the filters with the frequent ``lines`` inserted and the other ``lines`` deleted."""
        is_insert = self._is_frequent("n_documents")
        edits = lines.groupBy(self._shard()).agg(
            sort_array(collect_list(when(is_insert, col("check")))).alias("entering"),
            sort_array(collect_list(when(~is_insert, col("check")))).alias("leaving"),
        )
        shards = filters.join(edits, "shard", "full")
        return checkpoint_step(
            map_partitions(shards, _TABLE_SCHEMAS["filters"], _update_filters),
            "filters",
        )

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines their shard's filter may contain. Tasks load one filter at a time."""
        salt = pmod(xxhash64("doc_id"), lit(_REPLICAS)).alias("replica")
        replicas = explode(sequence(lit(0), lit(_REPLICAS - 1))).alias("replica")
        partitioned = (
            union_by_name(
                [
                    lines.select("*", self._shard(), salt),
                    self.filters.select("*", replicas),
                ]
            )
            .repartition("shard", "replica")
            .sortWithinPartitions("shard", col("slots").isNull())
        )
        return map_partitions(partitioned, _TABLE_SCHEMAS["references"], _probe_filters)


def _distinct_doc_ids(docs: DataFrame) -> DataFrame:
    return checkpoint_step(docs.select(col("doc_id").cast("bigint")).distinct(), "ids")


def _update_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each shard with its updated filter, or with null if the filter overflowed."""
    single_rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for (row,) in map(pa.RecordBatch.to_pylist, single_rows):
        inserts, deletes = (
            np.array(row[name] or [], np.int64) for name in ("entering", "leaving")
        )
        if row["slots"] is None:
            yield [row["shard"]], [CuckooFilter.of(inserts).to_bytes()]
            continue
        shard_filter = CuckooFilter(row["slots"])
        shard_filter.delete(deletes)
        try:
            shard_filter.insert(inserts)
        except FilterFullError:
            yield [row["shard"]], [None]
        else:
            yield [row["shard"]], [shard_filter.to_bytes()]


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the lines that pass their filter. Rows must be sorted by shard, filter rows first."""
    loaded_filters: dict[int, CuckooFilter] = {}
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shards)), len(batch)]
        ):
            rows = batch.slice(start, end - start)
            shard = shards[start]
            if rows["slots"][0].is_valid:
                loaded_filters = {shard: CuckooFilter(rows["slots"][0].as_py())}
            if shard in loaded_filters:
                lines = rows.select(["doc_id", *_LINE_KEY]).drop_null()
                yield lines.filter(
                    loaded_filters[shard].contains(lines["check"].to_numpy())
                ).columns
