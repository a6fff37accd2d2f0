"""Versioned Parquet tables with atomic multi-table commits.

Jobs never overwrite data. They write new Parquet folders and then commit a small manifest that
lists the folders of every table. Readers use the latest manifest, so a job that fails before
committing has no visible effect::

    <folder>/_versions/00000002.json
    <folder>/contacts/v2-1f3a.../part-*.parquet

A job writes only the changed rows, as a new part of the table. Most parts are append-only. A
*patch* also supersedes rows with matching keys in earlier parts (merge-on-read).

A folder without manifests is read as plain ``<name>.parquet`` tables. A single writer is assumed;
a concurrent writer fails when it finds that its version number has already been committed.
"""

import json
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, lit
from pyspark.sql.types import StructType

from contactloom.functions.id_words import bit_mask, word_index
from contactloom.model import TABLES, Directory
from contactloom.operators.combine import repartition_by_row_count, empty_table
from contactloom.operators.concurrency import run_concurrently
from contactloom.operators.upsert import DELETED
from contactloom.sources.filesystem import Location
from contactloom.sources.parquet_files import write_and_reopen

_PATCH_SUFFIX = "-patch"
_PART_NO = "_part_no"

# Above the row threshold, a table's patches are too large to broadcast. Rows are counted only when
# the byte threshold is exceeded, so that opening a small table does not trigger a Spark job.
_LARGE_PATCH_ROWS = 1_000_000
_LARGE_PATCH_BYTES = 4_000_000

# Folders written by this process. Only these are eligible for cleanup.
_written_here: set[str] = set()


class Patch(NamedTuple):
    """Upserts and deletes to apply to a table, matched on ``keys``."""

    rows: DataFrame
    keys: Sequence[str]


@dataclass(frozen=True)
class Snapshot:
    """The tables of a folder at one version, plus any unpublished writes made since.

    ``parts`` lists each table's Parquet folders, as paths relative to ``folder`` or as full URIs
    for external data. ``notes`` holds small JSON metadata values published with the tables.
    ``keys`` holds the merge keys of each patched table. ``written`` holds the last part this job
    wrote to each table, including all of its input columns.
    """

    spark: SparkSession
    folder: str
    version: int
    parts: Mapping[str, list[str]]
    schemas: Mapping[str, StructType]
    notes: Mapping[str, Any] = field(default_factory=dict)
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    written: Mapping[str, DataFrame] = field(default_factory=dict)

    @cached_property
    def directory(self) -> Directory:
        return Directory(self.table, self.notes.get("used_ids"))

    @property
    def row_counts(self) -> Mapping[str, int]:
        """The last recorded row count of each table, where available."""
        return self.notes.get("row_counts", {})

    def table(
        self, name: str, or_empty: StructType | None = None, by_words: bool = False
    ) -> DataFrame:
        """Read a table. A missing table raises, unless ``or_empty`` gives a fallback schema.

        Large patches are merged in partitions of bounded row count, hash-partitioned by key.
        ``by_words`` partitions by the bitmap word of the leading ID key, co-locating adjacent IDs.
        """
        if name not in self.parts:
            if or_empty is None:
                raise FileNotFoundError(f"no table {name} in {self.folder}")
            return empty_table(self.spark, or_empty)
        if not self.parts[name]:
            return empty_table(self.spark, self.schemas[name])
        schema = self.schemas[name]
        paths = self._paths(name)
        patch_paths = [path for path in paths if path.endswith(_PATCH_SUFFIX)]
        if not patch_paths:
            return self.spark.read.schema(schema).parquet(*paths)

        read_schema = (
            StructType([*schema]).add(_PART_NO, "integer").add(DELETED, "boolean")
        )
        df, patch_df = (
            self.spark.read.schema(read_schema).parquet(*group)
            for group in (paths, patch_paths)
        )
        if patch_paths != paths[:1]:
            keys = self.keys[name]
            patch_bytes = sum(Location(self.spark, path).size() for path in patch_paths)
            patch_rows = patch_df.count() if patch_bytes > _LARGE_PATCH_BYTES else 0
            if patch_rows <= _LARGE_PATCH_ROWS:
                df = _drop_superseded(df, patch_df, keys)
            elif by_words:
                df = _drop_superseded_by_bitmap(
                    df, patch_df, keys, df.count() + patch_rows
                )
            else:
                df = _drop_superseded(
                    df,
                    _partition_for_hash_join(patch_df, keys, df.count() + patch_rows),
                    keys,
                )
        return df.filter(~col(DELETED).eqNullSafe(True)).select(*schema.names)

    def branch(self, folder: str) -> "Snapshot":
        """Return a shallow clone that writes later versions to a new folder. No data is copied."""
        parts = {name: self._paths(name) for name in self.parts}
        return replace(
            self, folder=str(Location(self.spark, folder)), version=0, parts=parts
        )

    def emptied(self, names: Container[str] = TABLES) -> "Snapshot":
        """Return a copy with the named tables truncated, by default all directory tables."""
        parts = {
            name: [] if name in names else existing
            for name, existing in self.parts.items()
        }
        return replace(self, parts=parts)

    def noting(self, **notes: Any) -> "Snapshot":
        """Return a copy with the given metadata merged into ``notes``."""
        return replace(self, notes={**self.notes, **notes})

    def write(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        appended: Mapping[str, DataFrame] | None = None,
        patches: Mapping[str, Patch] | None = None,
        before_write: Callable[[str], None] | None = None,
    ) -> "Snapshot":
        """Stage full ``tables``, ``appended`` rows and ``patches``, invisible until published.

        ``before_write`` is called with each table name and may raise to abort the job.
        """
        tables, patches = tables or {}, patches or {}
        to_write = {
            **tables,
            **(appended or {}),
            **{n: p.rows for n, p in patches.items()},
        }
        schemas = {
            name: df.schema for name, df in to_write.items() if name not in TABLES
        }
        parts = {}
        for name in to_write:
            existing = [] if name in tables else self.parts.get(name, [])
            part = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
            parts[name] = [*existing, part + _PATCH_SUFFIX if name in patches else part]

        def write_part(name: str) -> DataFrame:
            if before_write:
                before_write(name)
            is_patched = any(part.endswith(_PATCH_SUFFIX) for part in parts[name])
            metadata_cols = {_PART_NO: lit(len(parts[name]))} if is_patched else {}
            path = f"{self.folder}/{parts[name][-1]}"
            df = write_and_reopen(to_write[name].withColumns(metadata_cols), path)
            _written_here.add(path)
            return df

        written = run_concurrently(
            self.spark, {name: partial(write_part, name) for name in to_write}
        )
        return replace(
            self,
            parts={**self.parts, **parts},
            schemas={**self.schemas, **schemas},
            keys={**self.keys, **{name: patch.keys for name, patch in patches.items()}},
            written={**self.written, **written},
        )

    def publish(self) -> "Snapshot":
        """Commit all staged writes as the folder's latest version."""
        manifest = {
            "parts": self.parts,
            "schemas": {
                name: schema.jsonValue() for name, schema in self.schemas.items()
            },
            "notes": self.notes,
            "keys": self.keys,
        }
        _get_manifest_location(self.spark, self.folder, self.version + 1).create_text(
            json.dumps(manifest)
        )
        return replace(self, version=self.version + 1)

    def retire(self, keep: int) -> "Snapshot":
        """Delete the parts last referenced by the version just before the latest ``keep`` versions.

        Jobs that publish repeatedly call this after each commit so that superseded reports do not
        accumulate. Folders written by other runs are never deleted.
        """
        if keep < 1:
            raise ValueError("the newest version must be kept")
        if self.version > keep:
            expired_parts, retained_parts = (
                set(
                    chain(
                        *_read_manifest(self.spark, self.folder, version)[
                            "parts"
                        ].values()
                    )
                )
                for version in (self.version - keep, self.version - keep + 1)
            )
            for path in {
                f"{self.folder}/{part}" for part in expired_parts - retained_parts
            } & _written_here:
                Location(self.spark, path).remove()
                _written_here.discard(path)
        return self

    def _paths(self, name: str) -> list[str]:
        return [
            p if _is_external_path(p) else f"{self.folder}/{p}"
            for p in self.parts[name]
        ]


def open_tables(
    spark: SparkSession, folder: str, create: bool = False, version: int | None = None
) -> Snapshot:
    """Open a folder's latest published snapshot, or an earlier ``version``.

    Raises if the folder has no directory tables, unless ``create`` is set, in which case all eight
    tables start empty.
    """
    folder = str(Location(spark, folder))
    latest_version = _find_latest_version(spark, folder)
    if version is None:
        version = latest_version
    elif not 0 <= version <= latest_version:
        raise FileNotFoundError(f"no version {version} in {folder}")
    if version:
        manifest = _read_manifest(spark, folder, version)
        schemas = {
            name: StructType.fromJson(s) for name, s in manifest["schemas"].items()
        }
        parts = manifest["parts"]
        notes = manifest["notes"]
        keys = manifest.get("keys", {})
        return Snapshot(spark, folder, version, parts, schemas, notes, keys)

    schemas = {name: table.schema for name, table in TABLES.items()}
    unversioned = Snapshot(
        spark, folder, 0, {name: [f"{name}.parquet"] for name in TABLES}, schemas
    )
    if any(Location(spark, f"{folder}/{name}.parquet").exists() for name in TABLES):
        return unversioned
    if create:
        return unversioned.emptied()
    raise FileNotFoundError(f"no tables in {folder}")


def read_directory(spark: SparkSession, folder: str) -> Directory:
    """Read the eight directory tables from a folder's latest published snapshot."""
    return open_tables(spark, folder).directory


def _drop_superseded(
    df: DataFrame, patch_df: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Drop rows that match a row of a later patch on ``keys`` and any extra ``conditions``."""
    key_conditions = [df[key] == patch_df[key] for key in keys]
    is_older = coalesce(df[_PART_NO], lit(-1)) < patch_df[_PART_NO]
    return df.join(patch_df, [*conditions, *key_conditions, is_older], "left_anti")


def _drop_superseded_by_bitmap(
    df: DataFrame, patch_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    id_key, *other_keys = keys
    word = word_index(col(id_key))
    bitmap_df = (
        _partition_for_hash_join(patch_df, [word, *other_keys], row_count)
        .groupBy(word.alias("_word"), *other_keys, _PART_NO)
        .agg(bit_or(bit_mask(col(id_key))).alias("_bits"))
    )
    has_id = bitmap_df["_bits"].bitwiseAND(bit_mask(df[id_key])) != 0
    return _drop_superseded(
        df, bitmap_df, other_keys, word_index(df[id_key]) == bitmap_df["_word"], has_id
    )


def _partition_for_hash_join(
    patch_df: DataFrame, keys: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Split patches into partitions small enough for a shuffled hash join, avoiding a sort."""
    return repartition_by_row_count(patch_df, keys, row_count).hint("shuffle_hash")


def _is_external_path(part: str) -> bool:
    return ":/" in part


def _get_manifest_location(spark: SparkSession, folder: str, version: int) -> Location:
    return Location(spark, f"{folder}/_versions/{version:08d}.json")


def _read_manifest(spark: SparkSession, folder: str, version: int) -> dict[str, Any]:
    return json.loads(_get_manifest_location(spark, folder, version).read_text())


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
    latest_version, step = 0, 1
    while step:
        if _get_manifest_location(spark, folder, latest_version + step).exists():
            latest_version = latest_version + step
            step = step * 2
        else:
            step //= 2
    return latest_version
