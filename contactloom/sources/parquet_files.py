"""Standalone Parquet outputs."""

from pyspark.sql import DataFrame


def write_and_reopen(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not already exist."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
