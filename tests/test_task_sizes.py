"""Tests that large jobs limit the number of rows per task. All personal data is synthetic."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    shiftright,
    spark_partition_id,
)

from contactloom.jobs import publishing
from contactloom.operators import combine
from contactloom.operators.constraints import require_valid
from contactloom.operators.scratch import materialize
from contactloom.operators.upsert import DELETED
from contactloom.plans import names
from contactloom.plans.history import diff_tables
from contactloom.plans.loads import prepare_load
from contactloom.sources import snapshots
from contactloom.sources.snapshots import Patch
from tests.folders import make_df, make_staged_row
from tests.stated import assert_same_rows


@pytest.fixture
def few_partitions(settings):
    """Simulate large tables by disabling auto-broadcast joins and using two shuffle partitions."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def small_tasks(few_partitions, monkeypatch):
    monkeypatch.setattr(combine, "ROWS_PER_TASK", 500)


def _get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def _make_companies(spark, start, end, name_prefix):
    name = concat(lit(name_prefix), "id").alias("name")
    return spark.range(start, end).select(col("id").alias("company_id"), name)


def test_large_patch_validation_limits_partition_size_and_colocates_adjacent_ids(
    spark, blank, few_partitions, monkeypatch
):
    validated_dfs = []

    def capture_and_validate(read, *args):
        validated_dfs.append(read("companies"))
        return require_valid(read, *args)

    monkeypatch.setattr(publishing, "require_valid", capture_and_validate)
    base_snapshot = blank.write(
        {"companies": _make_companies(spark, 0, 400_000, "old")}
    )
    patch_df = _make_companies(spark, 200_000, 1_280_000, "new").withColumn(
        DELETED, lit(False)
    )
    published = publishing.publish_deletes(base_snapshot, {"companies": patch_df})
    assert published.notes["row_counts"]["companies"] == 1_280_000
    (df,) = validated_dfs
    assert max(_get_partition_sizes(df)) <= 500_000
    bitmap_words_df = df.select(
        spark_partition_id(), shiftright("company_id", 6)
    ).distinct()
    assert bitmap_words_df.count() == 1_280_000 // 64


@pytest.mark.parametrize("by_words", [False, True])
def test_large_patches_replace_or_delete_only_matching_keys(
    spark, blank, monkeypatch, by_words
):
    def make_phones(number, keys, deleted=None):
        rows = [(*key, number, deleted) for key in keys]
        schema = f"contact_id long, kind string, number string, {DELETED} boolean"
        return spark.createDataFrame(rows, schema)

    updated = [(n, "a") for n in (-(2**63), -65, -1, 0, 63, 2**63 - 1)]
    unchanged = [(n, "a") for n in (-64, -2, 1, 1, 31, 64, 127, 2**63 - 2)] + [(0, "b")]
    null_keys = [(None, "a"), (0, None)]
    removed = [(0, "a"), (32, "a")]
    key_cols = ["contact_id", "kind"]
    snapshot = (
        blank.write(
            {
                "phones": make_phones(
                    "old", updated * 2 + unchanged + null_keys + removed
                )
            }
        )
        .write(
            patches={"phones": Patch(make_phones("new", updated + null_keys), key_cols)}
        )
        .write(
            patches={
                "phones": Patch(make_phones("", removed * 2, deleted=True), key_cols)
            }
        )
        .write(appended={"phones": make_phones("back", removed[1:])})
    )
    monkeypatch.setattr(snapshots, "_LARGE_PATCH_BYTES", 0)
    monkeypatch.setattr(snapshots, "_LARGE_PATCH_ROWS", 0)
    expected = [(*k, "old") for k in unchanged + null_keys] + [(32, "a", "back")]
    expected += [(*k, "new") for k in updated + null_keys if k not in removed]
    assert_same_rows(snapshot.table("phones", by_words=by_words).collect(), expected)


def test_snapshot_diff_limits_rows_per_task(spark, blank, small_tasks):
    before = blank.write({"companies": _make_companies(spark, 0, 3_000, "old")})
    after = blank.write({"companies": _make_companies(spark, 500, 4_000, "new")})
    changes_df = diff_tables(before.directory, after.directory, {"companies": 3_500})
    assert max(_get_partition_sizes(changes_df)) <= 500
    change_counts = dict(changes_df.groupBy("change_type").count().collect())
    assert change_counts == {"delete": 500, "update": 2_500, "insert": 1_000}


def test_deduplication_limits_rows_per_task(spark, small_tasks):
    rows = [make_staged_row(email=f"c{n}@example.com") for n in range(4_000)] * 2
    deduped_df = prepare_load(make_df(spark, "staged_rows", rows)).survivors
    rows_per_task = [
        size for _, size in deduped_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 4_000
    assert max(rows_per_task) <= 500


def test_large_name_lookup_limits_rows_per_task(
    spark, blank, small_tasks, monkeypatch, capsys
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(names, "materialize", explain_and_materialize)
    snapshot = blank.write({"companies": _make_companies(spark, 1, 1_001, "c")})
    requested_df = _make_companies(spark, 1, 4_001, "c").toDF("step", "company")
    resolved_df = names.KeyResolver(snapshot.directory, {"companies": requested_df}).of(
        "companies"
    )
    assert_same_rows(resolved_df.collect(), requested_df.collect())
    task_counts = re.findall(
        r"hashpartitioning\(hash#\d+L, (\d+)\)", capsys.readouterr().out
    )
    assert task_counts and min(map(int, task_counts)) >= 4_000 / 500
