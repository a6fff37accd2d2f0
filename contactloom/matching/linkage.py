"""Record linkage between staged rows without an email and stored contacts.

Rows whose email matches a stored contact provide the ground truth. A logistic regression is trained
on most of them, without using email as a feature, and evaluated on the rest.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    trim,
    try_divide,
    xxhash64,
)

from contactloom.functions.text import null_if_empty
from contactloom.matching.imputation import assign_split
from contactloom.matching.profiles import (
    FIELDS_WITHOUT_EMAIL,
    Model,
    compare_neighbours,
    count_patterns,
    likely_pairs,
    profile_digest,
    staged_profile,
    stored_profiles,
)
from contactloom.model import Directory
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.scratch import materialize
from contactloom.plans.views import get_id_mapping

# An email on at least 1 / PLACEHOLDER_RATIO of the distinct rows is treated as a placeholder.
PLACEHOLDER_RATIO = 20

MIN_SCORE = 0.5

_OUTPUT_COLUMNS = (
    "batch_no",
    "first_name",
    "last_name",
    "address",
    "phone1",
    "split",
    "true_contact_id",
)
_NEWTON_STEPS = 50

# The two halves of a 128-bit staged row hash, used to detect duplicates without shuffling full rows.
_ROW_HASH_COLUMNS = ("row_hash_1", "row_hash_2")


def match_rows(staged: DataFrame, directory: Directory) -> DataFrame:
    """Find the best matching contact for each distinct row that is held out or has no email.

    ``matched_contact_id`` and ``score`` are null where no contact scores above ``MIN_SCORE``.
    """
    labelled_rows = _build_labelled_rows(staged, directory)
    contacts = materialize(
        stored_profiles(directory, FIELDS_WITHOUT_EMAIL), "stored-profiles"
    )
    profile_sources = [
        labelled_rows.select("profile", lit(True).alias("is_staged")),
        contacts.select("profile", "contact_id"),
    ]
    profiles = materialize(
        union_by_name(profile_sources)
        .groupBy("profile")
        .agg(
            F.max("is_staged").alias("is_staged"),
            F.min("contact_id").alias("contact_id"),
        )
        .withColumn("profile_id", monotonically_increasing_id()),
        "profiles",
    )
    is_stored = isnotnull("contact_id")
    comparisons = compare_neighbours(
        profiles, FIELDS_WITHOUT_EMAIL, col("is_staged"), is_stored
    )
    candidate_pairs = materialize(comparisons.drop("a", "b"), "pairs")

    def with_profile_id(df: DataFrame, id_col: str) -> DataFrame:
        profile_ids = profiles.select(profile_digest(), col("profile_id").alias(id_col))
        return join_skewed(df.select("*", profile_digest()), profile_ids, ["digest"])

    ground_truth = with_profile_id(contacts, "true_id").selectExpr(
        "contact_id AS true_contact_id", "true_id"
    )
    train = with_profile_id(labelled_rows.filter("split = 'train'"), "id_a").join(
        ground_truth, "true_contact_id"
    )
    model = _fit_logistic_regression(
        train.select("id_a", "true_id").distinct().join(candidate_pairs, "id_a")
    )

    best_matches = (
        likely_pairs(candidate_pairs, FIELDS_WITHOUT_EMAIL, model, above=MIN_SCORE)
        .join(profiles.selectExpr("profile_id AS id_b", "contact_id"), "id_b")
        .groupBy("id_a")
        .agg(
            min_by("contact_id", struct(-col("score"), "contact_id")).alias("matched"),
            F.max("score").alias("score"),
        )
    )
    rows_to_match = with_profile_id(
        labelled_rows.filter("split != 'train'").distinct(), "id_a"
    )
    matches = join_skewed(rows_to_match, best_matches, ["id_a"], "left")
    return matches.select(
        *_OUTPUT_COLUMNS, col("matched").alias("matched_contact_id"), "score"
    )


def _build_labelled_rows(staged: DataFrame, directory: Directory) -> DataFrame:
    """Return the rows with no email or with a stored, non-placeholder email.

    Adds ``split``, ``true_contact_id`` and ``profile``. Duplicate staged rows are retained, and the
    row hash ensures that only exact duplicates are equal in all output columns.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*staged.columns, *map(isnull, staged.columns)]
    df = staged.withColumns(
        {
            hash_col: xxhash64(lit(hash_col), *hash_inputs)
            for hash_col in _ROW_HASH_COLUMNS
        }
    )
    df = df.withColumn("email", null_if_empty(trim("email")))
    email_counts = materialize(
        df.groupBy("email").agg(count_distinct(*_ROW_HASH_COLUMNS).alias("n")), "sizes"
    )
    total = email_counts.agg(F.sum("n")).first()[0] or 0
    # Safe to broadcast: at most PLACEHOLDER_RATIO emails can reach this threshold.
    placeholders = email_counts.filter(col("n") * PLACEHOLDER_RATIO >= total)
    true_contact_id = col("contact_id")
    labelled = (
        df.join(broadcast(placeholders), "email", "left_anti")
        .join(get_id_mapping(directory, "contacts"), "email", "left")
        .filter(isnull("email") | true_contact_id.isNotNull())
        .withColumns(
            {
                "split": assign_split(true_contact_id, true_contact_id),
                "true_contact_id": true_contact_id,
            }
        )
    )
    with_profiles = labelled.select(
        *_OUTPUT_COLUMNS, *_ROW_HASH_COLUMNS, staged_profile(FIELDS_WITHOUT_EMAIL)
    )
    return materialize(with_profiles, "labelled")


def _fit_logistic_regression(training_pairs: DataFrame) -> Model:
    """Fit a ridge logistic regression to comparison pattern counts using Newton's method."""
    is_match = col("id_b") == col("true_id")
    features, pair_counts, match_counts = count_patterns(
        training_pairs, FIELDS_WITHOUT_EMAIL, count("*"), count_if(is_match)
    )
    weights = np.zeros(features.shape[1])

    def predict_proba(patterns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-patterns @ weights))

    for _ in range(_NEWTON_STEPS):
        probs = predict_proba(features)
        gradient = features.T @ (match_counts - pair_counts * probs) - weights
        neg_hessian = features.T * (
            pair_counts * probs * (1 - probs)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return predict_proba


def held_out_metrics(matches: DataFrame) -> dict[str, float | None]:
    """Return the row count, recall and precision for the test split."""
    true_positives = count_if(col("matched_contact_id") == col("true_contact_id"))
    metrics = matches.filter(col("split") == "test").agg(
        count("*").alias("test_rows"),
        try_divide(true_positives, count("*")).alias("recall"),
        try_divide(true_positives, count("matched_contact_id")).alias("precision"),
    )
    return metrics.first().asDict()
