"""Readers for the raw inputs, which always apply the declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from contactloom.model import INPUT_SCHEMAS
from contactloom.sources.filesystem import Location


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return read_input_at(spark, f"{folder}/{name}.parquet", name)


def read_input_at(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines with the named input's schema, failing on malformed records."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"no {name} at {path}")
    reader = spark.read.schema(INPUT_SCHEMAS[name]).option("mode", "FAILFAST")
    return reader.load(path, file_format)


def stream_input(
    spark: SparkSession, path: str, name: str, files_per_piece: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder with the named input's schema, oldest first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_piece:
        reader = reader.option("maxFilesPerTrigger", files_per_piece)
    return reader.parquet(path)
