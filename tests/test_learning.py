"""Tests for the ML jobs, evaluated on held-out rows. All contact data is synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from contactloom.matching import imputation, linkage
from contactloom.sources.inputs import read_input
from contactloom.sources.snapshots import read_directory
from tests.folders import make_contact
from tests.stated import assert_same_rows, open_duckdb


def _read_sample_directory(spark, data_root):
    return read_directory(spark, str(data_root / "sf0.01"))


def _assert_complete(predictions_df, input_df, label_col):
    predictions = predictions_df.collect()
    train_labels = {row[label_col] for row in predictions if row.split == "train"}
    assert (
        len({row.contact_id for row in predictions})
        == len(predictions)
        == input_df.count()
    )
    assert all(
        row[f"predicted_{label_col}"] in train_labels and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_department_predictions_beat_majority_baseline_without_label_leakage(
    spark, data_root
):
    directory = _read_sample_directory(spark, data_root)
    predictions_df = imputation.suggest_departments(directory)
    _assert_complete(predictions_df, directory["contacts"], "department_id")
    metrics = imputation.held_out_accuracy(predictions_df, "department_id")
    assert metrics["test_rows"] >= 400
    assert metrics["accuracy"] >= metrics["commonest_guess_accuracy"] + 0.25

    corrupted_label = expr("IF(contact_id % 5 = 0, 45, department_id)")
    contacts_df = (
        directory["contacts"]
        .withColumn("department_id", corrupted_label)
        .repartition(3)
    )
    rerun_df = imputation.suggest_departments(
        directory.replacing({"contacts": contacts_df})
    )
    prediction_cols = ("contact_id", "predicted_department_id", "confidence")
    assert_same_rows(
        rerun_df.select(*prediction_cols).collect(),
        predictions_df.select(*prediction_cols).collect(),
    )


def test_state_predictions_meet_accuracy_threshold_without_label_leakage(
    spark, data_root
):
    directory = _read_sample_directory(spark, data_root)
    predictions_df = imputation.suggest_states(directory)
    _assert_complete(predictions_df, directory["addresses"], "state_id")
    assert imputation.held_out_accuracy(predictions_df, "state_id")["accuracy"] >= 0.95

    replacement_city_id = directory["cities"].first().city_id
    corrupted_city_id = expr(f"IF(contact_id % 5 = 0, {replacement_city_id}, city_id)")
    addresses_df = (
        directory["addresses"].withColumn("city_id", corrupted_city_id).repartition(3)
    )
    rerun_df = imputation.suggest_states(
        directory.replacing({"addresses": addresses_df})
    )
    prediction_cols = ("contact_id", "predicted_state_id", "confidence")
    assert_same_rows(
        rerun_df.select(*prediction_cols).collect(),
        predictions_df.select(*prediction_cols).collect(),
    )


def test_imputation_handles_empty_and_single_class_training_sets(stored):
    non_training_contacts = [make_contact(5, department_id=2), make_contact(6)]
    untrained_df = imputation.suggest_departments(
        stored(contacts=non_training_contacts).directory
    )
    assert sorted(untrained_df.collect()) == [
        (5, "test", 2, None, None),
        (6, "unlabelled", *[None] * 3),
    ]

    all_contacts = [
        *non_training_contacts,
        make_contact(1, department_id=7),
        make_contact(2, department_id=7),
    ]
    single_class_df = imputation.suggest_departments(
        stored(contacts=all_contacts).directory
    )
    assert [row[3:] for row in single_class_df.collect()] == [(7, 1.0)] * 4


def test_record_linkage_matches_staged_rows_to_contacts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    staged_df = read_input(spark, data_dir, "staged_rows")
    matches_df = linkage.match_rows(staged_df, _read_sample_directory(spark, data_root))
    metrics = linkage.held_out_metrics(matches_df)
    assert (
        metrics["test_rows"] >= 400
        and metrics["recall"] >= 0.9
        and metrics["precision"] >= 0.95
    )

    actual = matches_df.collect()
    assert all(
        (row.score is None) == (row.matched_contact_id is None) for row in actual
    )
    with open_duckdb(data_dir) as connection:
        expected = connection.sql("""
            SELECT batch_no, r.first_name, r.last_name, address, phone1,
                if(key = '', 'unlabelled', 'test'), contact_id
            FROM (
                SELECT *, coalesce(trim(email, ' '), '') AS key,
                    count(*) OVER (PARTITION BY key) / count(*) OVER () AS share
                FROM (SELECT DISTINCT * FROM staged_rows)
            ) r LEFT JOIN contacts ON contacts.email = nullif(key, '')
            WHERE key = '' OR (share < 0.05 AND contact_id % 5 = 0)
            """).fetchall()
    assert_same_rows([row[:-2] for row in actual], expected)


def _make_households(num_households):
    """Yield two contacts per household with the same last name, address and home phone.

    All contacts share one company and work phone number.
    """
    rng = random.Random(8)

    def generate_name():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4)
        ).title()

    for _ in range(num_households):
        household = {
            "last_name": generate_name(),
            "address": f"{rng.randrange(99)} {generate_name()} Rd",
        }
        household |= {
            "zip": str(rng.randrange(9999)),
            "phone1": f"555{rng.randrange(10**7):07d}",
        }
        for _ in range(2):
            yield {
                **household,
                "first_name": generate_name(),
                "company_name": "Mill",
                "phone2": "555-010-0100",
            }
