"""Exact data quality reports for staged rows and stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    trim,
    when,
)

from contactloom.functions.emails import email_key, normalize_email
from contactloom.functions.text import (
    fold_case,
    is_filled,
    is_two_letters,
    concat_matching_names,
    null_if_empty,
)
from contactloom.model import FLAT_FIELDS, TABLES, Directory, get_child_references
from contactloom.operators.combine import join_skewed_groups, join_skewed, union_by_name
from contactloom.operators.constraints import VIOLATION_KINDS
from contactloom.operators.scratch import materialize
from contactloom.plans.loads import get_quarantine_rules
from contactloom.plans.survivors import clean_rows, pick_survivors
from contactloom.plans.views import get_id_mapping

TOP_DUPLICATES = 5


def unpivot_fields(staged: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Unpivot to one row per staged row and field: ``batch_no``, ``field_name`` and ``value``."""
    projected = staged.select(
        "batch_no", *(value.alias(name) for name, value in fields.items())
    )
    return projected.unpivot("batch_no", list(fields), "field_name", "value")


def find_duplicate_emails(staged: DataFrame, copies: str | None = None) -> DataFrame:
    """Return the raw emails that occur more than once in a batch. Nulls form one group.

    For pre-aggregated input, ``copies`` names the column that holds each row's count.
    """
    row_count = F.sum(copies) if copies else count("*")
    email_counts = staged.groupBy("batch_no", "email").agg(row_count.alias("row_count"))
    return email_counts.filter(col("row_count") > 1)


def top_duplicates(
    staged: DataFrame, top: int = TOP_DUPLICATES, copies: str | None = None
) -> DataFrame:
    """Return the most duplicated emails per batch. Each task emits only its local top N."""
    rank_window = Window.partitionBy("batch_no").orderBy(
        desc("row_count"), asc_nulls_last("email")
    )
    return (
        find_duplicate_emails(staged, copies)
        .select(
            "batch_no",
            row_number().over(rank_window).alias("place"),
            "email",
            "row_count",
        )
        .filter(col("place") <= top)
    )


def with_department_frequency(staged: DataFrame) -> DataFrame:
    """Clean the rows and add ``dept_count``, the row count per batch, email and department."""
    cleaned = clean_rows(staged).withColumn(
        "ballot", struct("email_key", "batch_no", "dept_key")
    )
    department_counts = materialize(
        cleaned.groupBy("ballot").agg(count("*").alias("dept_count")), "votes"
    )
    return join_skewed_groups(
        cleaned, department_counts, ["ballot"], "dept_count"
    ).drop("ballot")


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads that repeat an earlier upload's content and would overwrite newer values."""
    files = uploads.filter(col("csv_text") != "").select(
        "file_id", "file_name", "received_at", sha2("csv_text", 256).alias("digest")
    )
    files = materialize(files, "digests")
    first_uploads = files.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id"),
        min_by("received_at", "file_id").alias("first_received_at"),
    )
    return (
        join_skewed(files, first_uploads, ["digest"])
        .filter("file_id > first_file_id")
        .drop("digest")
    )


def find_invalid_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows with a missing name or email or an invalid state, and their ``problems``."""
    state = trim("state")
    rules = {
        **get_quarantine_rules(),
        "bad_state": is_filled(state) & ~is_two_letters(state),
    }
    flagged = staged.select(
        "batch_no", *FLAT_FIELDS, concat_matching_names(rules).alias("problems")
    )
    return flagged.filter(isnotnull("problems"))


def profile_fields(staged: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length per batch and field."""
    value = col("value")
    trimmed = col("trimmed")
    row_count = col("rows")
    value_stats = (
        unpivot_fields(staged, {name: col(name) for name in FLAT_FIELDS})
        .withColumn("trimmed", trim(value))
        .groupBy("batch_no", "field_name", "trimmed")
        .agg(
            count("*").alias("rows"),
            count_if((value != trimmed) & (trimmed != "")).alias("padded"),
            F.max(length(value)).alias("longest"),
        )
    )
    return value_stats.groupBy("batch_no", "field_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(trimmed.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(when(trimmed == "", row_count).otherwise(0)).alias("blank_rows"),
        F.sum("padded").alias("padded_rows"),
        count_if(trimmed != "").alias("distinct_values"),
        F.max("longest").alias("max_length"),
    )


def check_email_validity(staged: DataFrame, directory: Directory) -> DataFrame:
    """Return each distinct staged or stored email and whether it would pass request validation."""
    emails = union_by_name(
        [
            staged.select("email", lit(False).alias("stored")),
            directory["contacts"].select("email", lit(True).alias("stored")),
        ]
    )
    normalized = normalize_email("email")
    return (
        emails.filter(isnotnull("email"))
        .groupBy("email")
        .agg(
            normalized.isNotNull().alias("valid"),
            normalized.alias("normalized"),
            count_if(~col("stored")).alias("staged_count"),
            F.max("stored").alias("is_stored"),
        )
    )


def find_survivor_conflicts(staged: DataFrame) -> DataFrame:
    """Count the discarded non-empty values that differ from the survivor's, per email and field."""
    group_keys = ["batch_no", "email_key"]
    survivors_with_duplicates = materialize(
        pick_survivors(staged)
        .filter(col("source_rows") > 1)
        .select(*group_keys, "source_rows", struct(*FLAT_FIELDS).alias("kept")),
        "contested",
    )

    def build_conflict(field_name: str) -> Column:
        value = col(field_name)
        survivor_value = col("kept")[field_name]
        conflict = struct(
            lit(field_name).alias("field_name"),
            null_if_empty(survivor_value).alias("kept_value"),
            value.alias("value"),
        )
        return when((value != "") & ~value.eqNullSafe(survivor_value), conflict)

    return (
        join_skewed_groups(
            clean_rows(staged), survivors_with_duplicates, group_keys, "source_rows"
        )
        .select(*group_keys, inline(array(*map(build_conflict, FLAT_FIELDS))))
        .filter(isnotnull("value"))
        .groupBy(*group_keys, "field_name", "kept_value")
        .agg(
            count_distinct("value").alias("lost_values"), count("*").alias("lost_rows")
        )
    )


def find_case_insensitive_duplicates(directory: Directory) -> DataFrame:
    """Return the natural keys that are duplicated within a table after case folding."""
    folded_keys = {
        "contacts": fold_case("email"),
        "companies": fold_case("company"),
        "departments": fold_case("department"),
        "cities": concat("state", lit(":"), fold_case("city")),
    }
    keyed_rows = union_by_name(
        get_id_mapping(directory, table).select(
            lit(table).alias("table_name"),
            folded_key.alias("folded_key"),
            col(TABLES[table].id_column).alias("row_id"),
        )
        for table, folded_key in folded_keys.items()
    )
    return (
        keyed_rows.groupBy("table_name", "folded_key")
        .agg(count("*").alias("row_count"), F.min("row_id").alias("lowest_id"))
        .filter(col("row_count") > 1)
    )


def find_unreferenced_rows(directory: Directory) -> DataFrame:
    """Return the companies, departments, cities and states that no row references directly."""

    def find_unreferenced(table: str) -> DataFrame:
        id_column = TABLES[table].id_column
        referenced_ids = union_by_name(
            directory[child.name].select(id_column)
            for child, _ in get_child_references(table)
        )
        return (
            directory[table]
            .join(referenced_ids.distinct(), id_column, "left_anti")
            .select(
                lit(table).alias("table_name"), col(id_column).alias("row_id"), "name"
            )
        )

    return union_by_name(
        map(find_unreferenced, ("companies", "departments", "cities", "states"))
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, by ``table_name``."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def summarize_audit(directory: Directory, violations: DataFrame) -> DataFrame:
    """Return each table's total and violating row counts, counting a row once per violation kind."""
    table_counts = row_counts({table: directory[table] for table in TABLES})
    violating_rows = violations.drop("rule").distinct().drop("row")

    def count_violations(kind: str) -> Column:
        row_count = when(col("kind") == kind, col("copies")).otherwise(0)
        return F.sum(row_count).alias(f"{kind}_rows")

    by_table = union_by_name([table_counts, violating_rows]).groupBy("table_name")
    return by_table.agg(
        F.sum("row_count").alias("row_count"), *map(count_violations, VIOLATION_KINDS)
    )


def find_resurrected_contacts(
    directory: Directory, deletions: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the contacts marked for deletion that a staged batch would reinsert."""
    deletion_requests = deletions.groupBy("contact_id").agg(
        F.min("asked_at").alias("asked_at")
    )
    contacts_to_delete = get_id_mapping(directory, "contacts").join(
        deletion_requests, "contact_id"
    )
    staged_emails = (
        staged.groupBy(email_key("email").alias("email_key"), "batch_no")
        .agg(count("*").alias("rows"), F.max("loaded_at").alias("loaded_at"))
        .filter(col("email_key") != "")
    )
    return (
        contacts_to_delete.join(staged_emails, fold_case("email") == col("email_key"))
        .groupBy("contact_id", "email")
        .agg(
            F.sum("rows").alias("staged_count"),
            count("*").alias("batches"),
            F.max("batch_no").alias("last_batch"),
            bool_or(col("loaded_at") > col("asked_at")).alias("after_asking"),
        )
    )
