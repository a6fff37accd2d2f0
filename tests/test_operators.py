"""Test the generic operators across multiple partitions against brute-force implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from contactloom.operators import similarity
from contactloom.operators.combine import join_skewed
from contactloom.operators.components import connected_components
from contactloom.operators.concurrency import run_concurrently
from contactloom.operators.ordering import (
    join_as_of,
    add_row_numbers,
    add_rank_at_arrival,
    add_running_totals,
)
from contactloom.operators.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.stated import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_in_code_point_order(spark):
    words = ["", "Z", "a", "é", "ｚ", "🌿", *(f"w{n}" for n in range(300))]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    numbered_df = add_row_numbers(df, ["word"], "n", after=2**40)
    assert_same_rows(
        numbered_df.collect(), [(w, 2**40 + n) for n, w in enumerate(sorted(words), 1)]
    )


def test_running_totals_and_ranks_span_partitions(spark):
    rng = random.Random(7)
    keys = ["hot"] * 9 + ["cold", "rare"]
    rows = [
        (rng.choice(keys), n, rng.randrange(9), rng.choice([None, -1, 3]))
        for n in range(200)
    ]
    df = spark.createDataFrame(rows, "key string, n long, at long, value long")

    def get_window_rows(row):
        return [other for other in rows if other[0] == row[0] and other[2] <= row[2]]

    assert_same_rows(
        add_running_totals(df, ["at"], {"total": "value"}, ["key"]).collect(),
        [(*row, sum(other[3] or 0 for other in get_window_rows(row))) for row in rows],
    )
    assert_same_rows(
        add_rank_at_arrival(df, ["key"], ["n"], "at", "place").collect(),
        [
            (*row, sum(other[1] <= row[1] for other in get_window_rows(row)))
            for row in rows
        ],
    )


def test_as_of_join_matches_events_across_partitions(spark):
    rng = random.Random(1)
    probes = [
        (rng.choice(["hot"] * 9 + ["cold", "none", None]), at) for at in range(400)
    ]
    events = [
        ("hot", 30, "a"),
        ("hot", 31, None),
        ("hot", 350, "c"),
        ("cold", None, "stored"),
    ]

    def get_latest_event_before(key, at):
        prior_events = [
            e for e in events if e[0] == key and (e[1] is None or e[1] < at)
        ]
        return prior_events[-1] if prior_events else None

    joined_df = join_as_of(
        spark.createDataFrame(probes, "key string, at long"),
        spark.createDataFrame(events, "key string, at long, value string"),
        ["key"],
        "at",
        "seen",
    )
    assert_same_rows(
        joined_df.collect(),
        [(*probe, get_latest_event_before(*probe)) for probe in probes],
    )


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id)")
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    per_key_df = joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    assert len(per_key_df.collect()) == 20_001
    assert "skew=true" in per_key_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(10_000, 2**40), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((-5, leaf) for leaf in range(5_000, 5_300)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(180)),
        *[(9_000, 9_000), (9_001, 9_002), (9_002, 9_001)],
    ]
    members = defaultdict(set)
    for a, b in edges:
        merged = members[a] | members[b] | {a, b}
        members.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group), len(group))
        for node, group in members.items()
        if len(group) > 1
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(components_df.collect(), expected)


def _generate_typo_variants(rng, alphabet, lengths, edits):
    """Yield five randomly edited variants of a random string of each length.

    Each variant has at most ``edits`` edits per ten characters, or one edit if that is greater.
    """
    for length in lengths:
        original = rng.choices(alphabet, k=length)
        for _ in range(5):
            chars = list(original)
            for _ in range(rng.randint(0, max(1, round(edits * length / 10)))):
                pos = rng.choice([0, len(chars), rng.randint(0, len(chars))])
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            yield "".join(chars)


@pytest.mark.parametrize("long_text", [2, similarity.LONG_TEXT])
def test_finds_all_pairs_within_one_edit(spark, monkeypatch, long_text):
    monkeypatch.setattr(similarity, "LONG_TEXT", long_text)
    monkeypatch.setattr(similarity, "COPIES_PER_TILE", 3)
    rng = random.Random(3)
    lengths = [0, 1, 2, 2, 3, 3, 4, 9, 300, 1_000, 1_001, 1_002, 20_000]
    texts = [*_generate_typo_variants(rng, "aé🌿 ", lengths, edits=0), *["same"] * 20]
    rows = [
        (n, text, rng.choice([1, 1, 2, None])) for n, text in enumerate([*texts, None])
    ]

    def capped_edit_distance(a, b):
        if a == b:
            return 0
        pos = next(
            i for i in range(max(len(a), len(b))) if a[i : i + 1] != b[i : i + 1]
        )
        return (
            1
            if a[pos + 1 :] in (b[pos + 1 :], b[pos:]) or a[pos:] == b[pos + 1 :]
            else 2
        )

    non_null_rows = [row for row in rows if None not in row]
    candidate_pairs = [
        (a, b) for a, b in combinations(non_null_rows, 2) if a[2] == b[2]
    ]
    matches = [
        (a, b) for a, b in candidate_pairs if capped_edit_distance(a[1], b[1]) < 2
    ]
    df = spark.createDataFrame(rows, "id long, text string, city long")
    pairs_df = similarity.find_pairs_within_one_edit(df, "id", "text", ["city"])
    assert_same_rows(
        pairs_df.collect(),
        [(a[0], b[0], a[2], capped_edit_distance(a[1], b[1])) for a, b in matches],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_pairs_meeting_trigram_jaccard_threshold(spark, threshold):
    lengths = [*range(2, 60), *range(60, 130, 2), 400]
    texts = [
        *_generate_typo_variants(random.Random(4), "abcdefgé𝔞", lengths, edits=0.6),
        "aaa",
        "aaaa",
        "ab",
    ]
    trigram_sets = [
        {text[pos : pos + 3] for pos in range(len(text) - 2)} for text in texts
    ]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(trigram_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    assert float(threshold) in {score for _, _, score in expected}
    df = spark.createDataFrame(list(enumerate([*texts, None])), "id long, text string")
    pairs_df = similarity.find_pairs_by_trigram_overlap(df, "id", "text", threshold)
    assert_same_rows(pairs_df.collect(), expected)


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    def get_first_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_path = get_first_file(materialize(spark.range(1), "outside"))
    with scratch_scope(spark):
        actions = dict.fromkeys(
            "ab", lambda: get_first_file(materialize(spark.range(1), "inside"))
        )
        scoped_paths = run_concurrently(spark, actions).values()
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session({}))
