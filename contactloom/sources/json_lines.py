"""Read and write JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from contactloom.functions.json_text import to_json_object


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as UTF-8 JSON Lines, preserving null fields."""
    df.select(to_json_object(struct("*"))).write.text(folder, lineSep="\n")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw, unparsed lines into a ``json_line`` column."""
    return spark.read.text(folder, lineSep="\n").toDF("json_line")
