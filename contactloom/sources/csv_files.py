"""Read and write contact lists: CSV files with a header and eleven positional string columns.

Each file is accepted or rejected as a whole. The rejection reasons are ``missing``,
``unclosed_quote`` and ``field_count`` (a record has the wrong number of fields).
"""

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from contactloom.functions.csv_text import (
    count_separators,
    has_odd_quotes,
    split_fields,
    split_records,
)
from contactloom.model import FLAT_FIELDS
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.scratch import materialize, new_scratch_path
from contactloom.sources.filesystem import Location

_FILE_COLUMNS = ("file_id", "file_name", "received_at")
_LISTING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
        "path": pa.string(),
        "size": pa.int64(),
    }
)
_MARKER_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)\Z")
# File and folder names that Spark's file listing skips.
_HIDDEN_PATH_PATTERN = re.compile(r"/\.|/_[^/=]*(/|\Z)|\._COPYING_\Z")

# The records of an upload are distributed across partitions in chunks of this size.
_RECORDS_PER_RUN = 512

# Maximum number of lines per split when reading files from storage.
_LINES_PER_SPLIT = 32_768

# Default limit on files per micro-batch; any others are picked up by later triggers.
MAX_FILES_PER_TRIGGER = 10_000


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning a set of CSV files.

    ``files`` has ``file_id``, ``file_name``, ``received_at``, ``problem`` (null if the file is
    well-formed) and the ``records`` count (null if it is rejected). ``rows`` has ``file_id``,
    ``received_at`` and the eleven fields of every record in a well-formed file.
    """

    files: DataFrame
    rows: DataFrame

    def as_batches(self) -> DataFrame:
        """Return the records as staged rows, with one batch per file."""
        return self.rows.withColumnsRenamed(
            {"file_id": "batch_no", "received_at": "loaded_at"}
        )


def scan_uploads(uploads: DataFrame) -> CsvScan:
    """Parse files stored in the ``csv_text`` column, one file per row."""
    text = col("csv_text")
    problem = when(text.isNull(), "missing").when(
        has_odd_quotes(text), "unclosed_quote"
    )
    record_array = when(isnull("problem"), split_records(text))
    records = (
        uploads.withColumn("problem", problem)
        .select(
            *_FILE_COLUMNS,
            "problem",
            posexplode_outer(record_array).alias("position", "record"),
        )
        .repartition("file_id", floor(col("position") / _RECORDS_PER_RUN))
        .withColumn("record", when(col("position") > 0, col("record")))
    )
    return _parse_records(records)


def scan_files(
    spark: SparkSession, paths: str | Sequence[str], id_offset: int = 0
) -> CsvScan:
    """Read CSV files or folders, assigning file ids in path order from ``id_offset + 1``.

    Large files are read in parallel splits even though quoted fields may contain line breaks: a
    line starts inside quotes if an odd number of earlier lines have an odd quote count. Every file
    is validated, regardless of its name, size or depth. Only the marker and checksum files that
    Spark's own writers leave in a folder are skipped.
    """
    files, source_paths = _list_files(
        spark, [paths] if isinstance(paths, str) else paths, id_offset
    )
    # Spark treats paths as globs, so escape characters such as brackets and asterisks in file names.
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in source_paths]
    lines = materialize(
        spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("line_no"),
            has_odd_quotes("value").cast("long").alias("odd"),
            col("value").alias("line"),
        ),
        "csv-lines",
    )
    chunk_id = floor(col("line_no") / _LINES_PER_SPLIT)
    lines = lines.withColumn("split", struct("offset", chunk_id.alias("run")))
    splits = materialize(_describe_splits(lines, files), "csv-splits")
    readable_lines = lines.join(splits.filter(isnull("problem")), ["path", "split"])
    return _parse_records(
        union_by_name(
            [
                splits.select(*_FILE_COLUMNS, "problem"),
                _assemble_records(readable_lines),
            ]
        )
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Return a stream with the ``path`` of each file that appears under a folder, oldest first.

    Empty files and names that start with ``_`` or ``.`` are ignored, because they look like
    uploads in progress. :func:`list_ignored_files` lists them.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_trigger or MAX_FILES_PER_TRIGGER)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(col("_metadata.file_path").alias("path"))
    )


def list_ignored_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files currently under a folder that :func:`watch_files` ignores."""
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"no CSV input at {folder}")
    prefix_length = len(str(location))
    return sorted(
        path
        for path, size, _ in location.files()
        if (not size or _HIDDEN_PATH_PATTERN.search(path, prefix_length))
        and not _MARKER_FILE_PATTERN.search(path)
    )


def write_files(df: DataFrame, folder: str) -> None:
    """Write the eleven fields to a new folder as CSV that round-trips through :func:`scan_files`."""
    df.select(*FLAT_FIELDS).write.csv(
        folder,
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        escape='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _list_files(
    spark: SparkSession, paths: Sequence[str], id_offset: int
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame with one row per input file, and the paths to read the files from."""
    entries = set()
    for path in paths:
        location = Location(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"no CSV input at {path}")
        requested_path = str(location)
        entries |= {
            e
            for e in location.files()
            if e.path == requested_path or not _MARKER_FILE_PATTERN.search(e.path)
        }

    rows, source_paths = [], []
    for file_id, entry in enumerate(sorted(entries), start=id_offset + 1):
        source = Location(spark, entry.path)
        name = entry.path.rpartition("/")[2]
        if name.startswith(("_", ".")):
            # Spark skips hidden files even when given their exact path, so read a renamed copy.
            visible_copy = Location(
                spark, f"{new_scratch_path(spark, 'delivered')}{name}"
            )
            source.copy_to(visible_copy)
            source = visible_copy
        rows.append(
            (file_id, name, entry.modified_ms * 1_000, source.uri(), entry.size)
        )
        source_paths.append(str(source))
    table = pa.Table.from_pylist(
        [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows], _LISTING_SCHEMA
    )
    return spark.createDataFrame(table), source_paths


def _describe_splits(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file-level parsing context for each split; a file with no splits gets one row."""
    splits = lines.groupBy("path", "split").agg(
        F.sum("odd").alias("odd_in_split"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
    )
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split")
    odd_line_count = F.sum("odd_in_split")
    # The reader strips line feeds and the BOM, so detect a missing final newline from the file size.
    lacks_final_newline = (F.sum("bytes").over(file_window) - 1 - col("size")).isin(
        0, -len(BOM_UTF8)
    )
    is_last_split = lead("split").over(ordered_window).isNull()
    return files.join(splits, "path", "left").select(
        *_FILE_COLUMNS,
        "path",
        "split",
        "odd_in_split",
        when(odd_line_count.over(file_window) % 2 == 1, "unclosed_quote")
        .when(isnull("split") & (col("size") > len(BOM_UTF8)), "missing")
        .alias("problem"),
        (odd_line_count.over(ordered_window) - col("odd_in_split")).alias(
            "odd_in_earlier_splits"
        ),
        when(row_number().over(ordered_window) == 1, col("first")).alias("header_line"),
        when(is_last_split & lacks_final_newline, col("last")).alias("unended_line"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into CSV records, dropping each file's header.

    A multiline record spans from one line with an odd quote count to the next. Only splits that
    contain part of such a record are shuffled. Its field count is checked before concatenation, so
    that two stray quotes far apart do not collect every line between them into one row.
    """
    lines = lines.withColumns(
        {
            "is_header": col("line_no").eqNullSafe(col("header_line")),
            "is_unended": col("line_no").eqNullSafe(col("unended_line")),
        }
    )
    is_simple_split = (col("odd_in_split") == 0) & (
        col("odd_in_earlier_splits") % 2 == 0
    )
    split_window = Window.partitionBy("path", "split").orderBy("line_no")
    odd_before = (
        col("odd_in_earlier_splits") + F.sum("odd").over(split_window) - col("odd")
    )
    starts_quoted = col("odd_before") % 2 == 1
    span_id = when((col("odd") == 1) | starts_quoted, floor(col("odd_before") / 2))
    tagged_lines = (
        lines.filter(~is_simple_split)
        .withColumn("odd_before", odd_before)
        .withColumn("span", span_id)
    )

    fragments = tagged_lines.filter(isnotnull("span"))
    record_key = [*_FILE_COLUMNS, "span"]
    has_valid_field_count = (
        F.sum(count_separators("line", starts_quoted)) == len(FLAT_FIELDS) - 1
    )
    spans = fragments.groupBy(*record_key).agg(
        has_valid_field_count.alias("fits"), F.max("is_header").alias("is_header")
    )
    multiline_records = (
        join_skewed(
            fragments, spans.filter("fits AND NOT is_header"), record_key, "left_semi"
        )
        .groupBy(*record_key)
        .agg(
            sort_array(collect_list(struct("split", "line_no", "line"))).alias(
                "pieces"
            ),
            F.max("is_unended").alias("is_unended"),
        )
        .withColumns({"line": array_join("pieces.line", "\n"), "is_header": lit(False)})
    )
    malformed_records = spans.filter("NOT fits").withColumn("line", lit(""))

    text = when(col("is_unended"), col("line"))
    return (
        union_by_name(
            [
                lines.filter(is_simple_split),
                tagged_lines.filter(isnull("span")),
                multiline_records,
                malformed_records,
            ]
        )
        .filter(~col("is_header"))
        .select(
            *_FILE_COLUMNS,
            text.otherwise(regexp_replace("line", r"\r\z", "")).alias("record"),
        )
    )


def _parse_records(records: DataFrame) -> CsvScan:
    """Parse each ``record`` into fields. Rows with a null record only carry file metadata."""
    fields = col("fields")
    parsed = materialize(
        records.withColumn("fields", split_fields("record")).select(
            *_FILE_COLUMNS,
            col("problem").alias("unreadable"),
            array_size(fields).alias("width"),
            *(get(fields, index).alias(name) for index, name in enumerate(FLAT_FIELDS)),
        ),
        "csv-records",
    )
    has_wrong_field_count = bool_or(col("width") != len(FLAT_FIELDS))
    problem = coalesce("unreadable", when(has_wrong_field_count, "field_count"))
    record_count = when(problem.isNull(), count("width"))
    files = materialize(
        parsed.groupBy(*_FILE_COLUMNS, "unreadable")
        .agg(problem.alias("problem"), record_count.alias("records"))
        .drop("unreadable"),
        "csv-files",
    )
    rejected_file_ids = files.filter(isnotnull("problem")).select("file_id")
    rows = join_skewed(
        parsed.filter(isnotnull("width")), rejected_file_ids, ["file_id"], "left_anti"
    )
    return CsvScan(files, rows.select("file_id", "received_at", *FLAT_FIELDS))
