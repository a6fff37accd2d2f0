"""Queries that profile input data and check its quality before loading."""

from pyspark.sql import DataFrame, SparkSession

from contactloom.model import INPUT_SCHEMAS, TABLES
from contactloom.plans import estimates, quality, survivors
from contactloom.sources.inputs import read_input
from contactloom.sources.snapshots import read_directory


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_rows")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every raw input and stored table."""
    inputs = {name: read_input(spark, data_dir, name) for name in INPUT_SCHEMAS}
    directory = read_directory(spark, data_dir)
    return quality.row_counts(inputs | {name: directory[name] for name in TABLES})


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staged rows as a load does: trim, add match keys and drop rows without an email."""
    return survivors.clean_rows(_read_staged(spark, data_dir).drop("loaded_at"))


def department_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows with the department frequencies used to select survivors."""
    return quality.with_department_frequency(
        _read_staged(spark, data_dir).drop("loaded_at")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded files whose content duplicates a file with an earlier id."""
    return quality.find_duplicate_uploads(read_input(spark, data_dir, "upload_files"))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw email values that occur more than once in a batch."""
    return quality.find_duplicate_emails(_read_staged(spark, data_dir))


def top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most duplicated emails in each batch."""
    return quality.top_duplicates(_read_staged(spark, data_dir))


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with a missing name, a missing email or a malformed state."""
    return quality.find_invalid_rows(_read_staged(spark, data_dir))


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize every staged or stored email using the rules for API requests."""
    return quality.check_email_validity(
        _read_staged(spark, data_dir), read_directory(spark, data_dir)
    )


def survivor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values discarded by deduplication, per email and field."""
    return quality.find_survivor_conflicts(_read_staged(spark, data_dir))


def batch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, padding, cardinality and length of each field per batch."""
    return quality.profile_fields(_read_staged(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of emails, companies, cities and departments in the batches."""
    return estimates.estimate_distinct_counts(_read_staged(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in at least 1% of rows: placeholder emails and phones, and dominant companies."""
    return estimates.find_frequent_values(_read_staged(spark, data_dir))


def approx_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of emails shared by each pair of batches."""
    return estimates.estimate_batch_overlaps(_read_staged(spark, data_dir))
