"""Impute departments and states that are missing from loaded data.

The model is a naive Bayes vote over categorical features, such as a contact's company or zip
prefix. Feature cardinality grows with the number of companies, so the model is a joined table,
never a vector on one machine. The reliability of each feature kind is learned from how often rows
with the same feature value have the same label.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    min_by,
    struct,
    substring,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from contactloom.functions.addresses import phone_digits, zip_digits
from contactloom.functions.text import fold_case
from contactloom.model import Directory
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.scratch import materialize

# Contacts whose id is divisible by this are held out from training.
HOLD_OUT_EVERY = 5

# Prevents the odds from overflowing a double for contacts with very many features.
_MAX_LOG_ODDS = 600


def assign_split(label: Column, contact_id: Column) -> Column:
    """Assign each row to the ``unlabelled``, ``test`` or ``train`` split."""
    is_held_out = contact_id % HOLD_OUT_EVERY == 0
    return (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def suggest_departments(directory: Directory) -> DataFrame:
    """Predict each contact's primary department from its company, email domain and city."""
    contacts = directory["contacts"]
    domain = fold_case(substring_index("email", "@", -1))
    features = union_by_name(
        [
            _unpivot_features(
                contacts, {"company": col("company_id"), "domain": domain}
            ),
            _unpivot_features(directory["addresses"], {"city": col("city_id")}),
        ]
    )
    return predict_labels(contacts, "department_id", features)


def suggest_states(directory: Directory) -> DataFrame:
    """Predict each address's state from its zip code and its contact's phone area codes."""
    addresses = directory["addresses"]
    zip_prefixes = {f"zip{n}": substring(zip_digits("zip"), 1, n) for n in (2, 3, 5)}
    area_code = substring(phone_digits("number"), 1, 3)
    features = union_by_name(
        [
            _unpivot_features(addresses, zip_prefixes),
            _unpivot_features(directory["phones"], {"area": area_code}),
        ]
    )
    return predict_labels(
        addresses.join(directory["cities"], "city_id", "left"), "state_id", features
    )


def _unpivot_features(df: DataFrame, feature_exprs: Mapping[str, Column]) -> DataFrame:
    string_cols = (
        expr.cast("string").alias(kind) for kind, expr in feature_exprs.items()
    )
    wide_df = df.select("contact_id", *string_cols)
    return wide_df.unpivot("contact_id", list(feature_exprs), "kind", "value").filter(
        isnotnull("value")
    )


def predict_labels(df: DataFrame, label_col: str, features: DataFrame) -> DataFrame:
    """Train on the ``train`` split and predict ``label_col`` for every row.

    ``features`` has ``contact_id``, ``kind`` and ``value``. Returns ``contact_id``, ``split``, the
    label, ``predicted_<label_col>`` and ``confidence``; the last two are null without training rows.
    """
    split = assign_split(col(label_col), col("contact_id"))
    df = df.select("contact_id", split.alias("split"), label_col)
    train = df.filter(col("split") == "train").select(
        "contact_id", col(label_col).alias("label")
    )
    label_counts = materialize(train.groupBy("label").count(), "label-counts")
    total, majority_label, majority_count = label_counts.agg(
        F.sum("count"), _most_frequent_label(), F.max("count")
    ).first()
    if not total:
        output_types = {
            f"predicted_{label_col}": df.schema[label_col].dataType,
            "confidence": "double",
        }
        return df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in output_types.items()
            }
        )

    priors = label_counts.select("label", (col("count") / total).alias("prior"))
    votes = join_skewed(
        features, _learn_votes(train, features, priors), ["kind", "value"]
    )
    posterior_mass = col("prior") * exp(least(F.sum("weight"), lit(_MAX_LOG_ODDS)))
    best_labels = (
        votes.groupBy("contact_id", "label", "prior")
        .agg(posterior_mass.alias("mass"), F.max("share").alias("share"))
        .groupBy("contact_id")
        .agg(
            F.max(struct("mass", "label", "share")).alias("best"),
            F.sum(col("mass") - col("prior")).alias("added_mass"),
        )
    )
    # Votes can only add to a label's prior, so the majority label is always a candidate.
    baseline = struct(
        *map(lit, (majority_count / total, majority_label, majority_count / total))
    )
    prediction = greatest("best", baseline.cast(best_labels.schema["best"].dataType))

    # Correlated features inflate the posterior, so cap it at the best single-feature probability.
    confidence = least(
        prediction["mass"] / (1 + zeroifnull("added_mass")), prediction["share"]
    )
    return df.join(best_labels, "contact_id", "left").select(
        *df.columns,
        prediction["label"].alias(f"predicted_{label_col}"),
        F.round(confidence, 6).alias("confidence"),
    )


def _most_frequent_label() -> Column:
    return min_by("label", struct(-col("count"), "label"))


def _learn_votes(train: DataFrame, features: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each feature value's top ``label``, its smoothed ``share`` and log-odds ``weight``.

    A value's label distribution is modelled as a Dirichlet draw around the priors. Two rows with
    the same value then agree beyond chance with probability 1 / (1 + concentration), which gives
    the concentration of each feature kind. Weights are decimals, so that their sums do not depend
    on row order.
    """
    n, prior = col("count"), col("prior")
    feature_stats = materialize(
        features.join(train, "contact_id")
        .groupBy("kind", "value", "label")
        .count()
        .groupBy("kind", "value")
        .agg(
            _most_frequent_label().alias("label"),
            F.max(n).alias("hits"),
            F.sum(n).alias("rows"),
            try_divide(F.sum(n * (n - 1.0)), F.sum(n) - 1).alias("agreeing"),
        ),
        "clues",
    )
    chance_agreement = priors.agg(F.sum(prior * prior)).first()[0]
    observed_agreement = F.sum("agreeing") / F.sum(when(col("rows") > 1, col("rows")))
    kappa = try_divide(observed_agreement - chance_agreement, lit(1 - chance_agreement))
    concentration = 1 / least(greatest(kappa, lit(0.001)), lit(0.999)) - 1
    concentration_by_kind = feature_stats.groupBy("kind").agg(
        concentration.alias("concentration")
    )

    prior_strength = col("concentration")
    smoothed_share = (col("hits") + prior_strength * prior) / (
        col("rows") + prior_strength
    )
    weight = ln(try_divide(smoothed_share * (1 - prior), (1 - smoothed_share) * prior))
    return (
        feature_stats.join(broadcast(concentration_by_kind), "kind")
        .join(priors, "label")
        .withColumns({"share": smoothed_share, "weight": weight.cast("decimal(8,4)")})
        .filter(col("weight") > 0)
    )


def held_out_accuracy(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return the test row count, model accuracy and majority-class baseline accuracy."""
    train = predictions.filter(col("split") == "train")
    label_counts = train.groupBy(col(label_col).alias("label")).count()
    majority_label = label_counts.agg(_most_frequent_label()).first()[0]
    true_label = col(label_col)
    metrics = predictions.filter(col("split") == "test").agg(
        count("*").alias("test_rows"),
        avg((true_label == col(f"predicted_{label_col}")).cast("int")).alias(
            "accuracy"
        ),
        avg((true_label == majority_label).cast("int")).alias(
            "commonest_guess_accuracy"
        ),
    )
    return metrics.first().asDict()
