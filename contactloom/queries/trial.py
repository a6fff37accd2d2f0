"""Scratch tables for running a job end to end without modifying its source tables."""

from pyspark.sql import SparkSession

from contactloom.operators.scratch import new_scratch_path
from contactloom.sources.snapshots import Snapshot, open_tables


def open_scratch_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the tables in ``data_dir`` on a branch that writes new versions to scratch space."""
    return open_tables(spark, data_dir).branch(new_scratch_path(spark, "tables"))


def create_empty_tables(spark: SparkSession) -> Snapshot:
    """Create the eight tables in scratch space, with no rows."""
    return open_tables(spark, new_scratch_path(spark, "tables"), create=True)
