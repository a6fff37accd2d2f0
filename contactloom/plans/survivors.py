"""Clean staged rows and deduplicate them to one whole row per email.

The survivorship rules prefer, in order:

1. a non-empty department;
2. the most frequent department, ignoring case, with null and empty counted separately;
3. the smallest department;
4. a non-empty company, and then a non-empty address;
5. the smallest remaining fields, so that the result is independent of row order.

Values are compared by code point, with nulls last. Deduplication uses two aggregations instead of a
window: each is partially aggregated before its shuffle, so a hot key such as a placeholder email
never sends all its rows to one task. If the hot keys are known, the rows of all other emails are
shuffled only once for both aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    struct,
    trim,
    when,
)

from contactloom.functions.text import (
    fold_case,
    is_filled,
    null_if_empty,
    upper_letters,
)
from contactloom.model import FLAT_FIELDS
from contactloom.operators.combine import repartition_by_row_count

_TIEBREAK_COLUMNS = [
    name for name in FLAT_FIELDS if name not in ("email", "department")
]

# An email is a hot key if it exceeds _HOT_KEY_MIN_ROWS rows and ranks in the top _MAX_HOT_KEYS.
_HOT_KEY_MIN_ROWS = 10_000
_MAX_HOT_KEYS = 1_000


def clean_rows(staged: DataFrame) -> DataFrame:
    """Trim the fields, upper-case the state, add match keys and drop rows without an email."""
    cleaned_columns = {name: trim(name) for name in FLAT_FIELDS}
    cleaned_columns["state"] = upper_letters(cleaned_columns["state"])
    return (
        staged.withColumns(cleaned_columns)
        .filter(col("email") != "")
        .withColumns(
            {"email_key": fold_case("email"), "dept_key": fold_case("department")}
        )
    )


def build_ranking_struct() -> Column:
    """Pack a cleaned row into a struct that sorts by survivorship rules 3 to 5."""

    def nulls_last(name: str) -> list[Column]:
        return [isnull(name).alias(f"null_{name}"), col(name)]

    return struct(
        *nulls_last("department"),
        (~is_filled("company_name")).alias("no_company"),
        (~is_filled("address")).alias("no_address"),
        "email",
        *(sort_key for name in _TIEBREAK_COLUMNS for sort_key in nulls_last(name)),
    )


def aggregate_department_candidates(
    cleaned: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the row count (``dept_count``) and top row (``best``) per email and department."""
    # These are sort-based aggregations, which are fastest with the highest-cardinality key first.
    ranked = cleaned.withColumn("ranked", build_ranking_struct())
    return ranked.groupBy("email_key", *within, "dept_key").agg(
        count("*").alias("dept_count"), F.min("ranked").alias("best")
    )


def select_best_candidates(
    candidates: DataFrame, source_rows: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Select the top-ranked candidate for each email. ``source_rows`` must be an aggregate."""
    sort_key = struct(
        (~is_filled("dept_key")).alias("no_department"),
        (-col("dept_count")).alias("rarity"),
        "best",
        "dept_key",
    )
    best_candidates = candidates.groupBy("email_key", *within).agg(
        F.min(when(isnotnull("best"), sort_key)).alias("winner"),
        source_rows.alias("source_rows"),
    )
    return best_candidates.select(
        *within,
        "email_key",
        *(f"winner.best.{name}" for name in FLAT_FIELDS),
        (-col("winner.rarity")).alias("dept_count"),
        "source_rows",
        "winner.dept_key",
    ).withColumn("department", null_if_empty("department"))


def find_hot_email_hashes(email_counts: DataFrame) -> list[int]:
    """Return the hashes of the most frequent match keys, given ``rows`` counts per raw ``email``.

    Every other key has either few rows or less than 0.1% of the total.
    """
    grouped = email_counts.filter(trim("email") != "").groupBy(
        F.hash(fold_case(trim("email")))
    )
    hot_key_counts = grouped.agg(F.sum("rows").alias("rows")).filter(
        col("rows") > _HOT_KEY_MIN_ROWS
    )
    return [
        key_hash
        for key_hash, _ in hot_key_counts.orderBy(desc("rows")).take(_MAX_HOT_KEYS)
    ]


def pick_survivors(
    staged: DataFrame,
    within: Sequence[str] = ("batch_no",),
    crowded: Sequence[int] | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Clean and deduplicate staged rows to one row per ``email_key`` and ``within`` group.

    ``dept_count`` counts the rows with the survivor's department, and ``source_rows`` counts all
    rows for the email. An empty department becomes null; other empty values are preserved.

    Passing the hashes from :func:`find_hot_email_hashes` as ``crowded`` saves a shuffle, and also
    passing the staged ``row_count`` bounds the rows sorted per task. Neither changes the result.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        candidates = aggregate_department_candidates(df, within)
        return select_best_candidates(candidates, F.sum("dept_count"), within).drop(
            "dept_key"
        )

    cleaned = clean_rows(staged)
    if crowded is None:
        return deduplicate(cleaned)
    is_hot_key = F.hash("email_key").isin(list(crowded))
    repartitioned = repartition_by_row_count(
        cleaned.filter(~is_hot_key), ["email_key"], row_count
    )
    return deduplicate(repartitioned).union(deduplicate(cleaned.filter(is_hot_key)))
