import numpy as np
import pytest
from pyspark.sql.functions import col, when

from contactloom.llm import queries
from contactloom.llm.quality import (
    classify_quality,
    add_strengths,
    fit_labels,
    fit_preferences,
)
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def generate_noisy_text(seed, noise_level):
    """Generate synthetic text in which ``noise_level`` out of every ten words are corrupted."""
    words = generate_text(seed, 100).split()
    return " ".join(
        "#$%" if i % 10 < noise_level else word for i, word in enumerate(words)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def ranker(spark):
    docs = make_documents(
        spark, [(n, generate_noisy_text(n, n % 5)) for n in range(100)]
    )
    pairs = [(n, n + 1) for n in range(99) if n % 5 < 4] + [(1, 999), (None, 2), (3, 3)]
    return fit_preferences(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )


def test_recovers_full_ranking_from_adjacent_pairwise_preferences(spark, ranker):
    docs = make_documents(
        spark, [(level, generate_noisy_text("unseen", level)) for level in range(5)]
    )
    actual = collect_by_id(
        add_strengths(with_conflicting_columns(docs, "strength"), ranker)
    )
    assert sorted(actual, key=lambda level: -actual[level].strength) == list(range(5))


def test_threshold_is_global_quantile_and_does_not_split_ties(spark, ranker):
    rows = [(level, generate_noisy_text("tied", level)) for level in range(5)] * 4
    actual = classify_quality(
        make_documents(spark, rows), ranker, reject_share=0.43
    ).collect()
    assert (
        sorted(row.doc_id for row in actual if not row.predicted) == [3] * 4 + [4] * 4
    )


def test_handles_edge_case_texts_and_labels(spark):
    rows = (
        make_edge_case_rows()
        + [(100 + n, generate_noisy_text(n, n % 2 * 5)) for n in range(40)]
        + [(None, "no id")]
    )
    label_rows = [(100 + n, 1 - n % 2) for n in range(30)] + [
        (100, 1),
        (None, 0),
        (0, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score", "features")
    actual = collect_by_id(
        classify_quality(docs, fit_labels(docs, labels(spark, label_rows), max_rows=20))
    )
    assert [actual[100 + n].predicted for n in range(40)] == [1, 0] * 20
    assert len(actual) == len(rows)
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in actual.values()
    )


def test_handles_single_class_labels_and_empty_input(spark):
    docs = make_documents(spark, [(1, "fine"), (2, None)])
    empty_df = make_documents(spark, [])
    actual = classify_quality(docs, fit_labels(docs, labels(spark, [(1, 1)]))).collect()
    assert [row.predicted for row in actual] == [1, 1]
    assert (
        classify_quality(empty_df, fit_labels(empty_df, labels(spark, []))).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    actual = collect_by_id(queries.quality_scores(spark, sample_dir))
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out = [row for row in labels_df.collect() if actual[row.doc_id].held_out]
    assert (
        np.mean([actual[row.doc_id].predicted == row.quality for row in held_out])
        >= 0.97
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == actual
