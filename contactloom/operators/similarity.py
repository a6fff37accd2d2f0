"""Exact similarity self-joins that avoid an all-pairs comparison.

Texts are deduplicated first, so a repeated text is compared only once. Each distinct text gets
signatures such that any two similar texts share at least one. An equi-join on the signatures
produces candidate pairs, which are verified and then expanded back to the original rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    pmod,
    right,
    sequence,
    struct,
    when,
    xxhash64,
)

from contactloom.operators import trigrams
from contactloom.operators.combine import (
    prevent_inlining,
    join_skewed,
    repartition_for_explode,
)
from contactloom.operators.scratch import materialize

# Target number of duplicates per task (one salt bucket, or tile) when expanding to row pairs.
COPIES_PER_TILE = 1_000

# Generating every single-character deletion takes quadratic time, so longer texts delete blocks.
LONG_TEXT = 1_000
_BLOCKS = 64


def find_pairs_within_one_edit(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs that match on ``within`` and whose texts differ by at most one code point.

    Returns ``id_a`` and ``id_b`` (with ``id_a < id_b``), the ``within`` columns and ``distance``.
    """
    texts_df = _distinct_texts(df, id_col, [*within, text_col])
    signatures_df = _deletion_signatures(texts_df, text_col, within)
    is_substitution = (col("gap_a") == col("gap_b")) & (col("group_a") < col("group_b"))
    is_insertion = (col("gap_a") == 0) & (col("gap_b") > 0)
    candidates_df = _find_candidate_pairs(
        signatures_df, signatures_df, is_substitution | is_insertion
    )

    distance = levenshtein(col("a")[text_col], col("b")[text_col], threshold=1)
    similar_df = _join_pair_groups(candidates_df, texts_df).filter(distance == 1)
    for name in within:
        similar_df = similar_df.filter(col("a")[name] == col("b")[name])
    matches_df = similar_df.select(
        "group_a", "group_b", *(f"a.{name}" for name in within), lit(1)
    )
    exact_df = texts_df.filter("copies > 1").select("group", "group", *within, lit(0))
    matches_df = matches_df.union(exact_df).toDF(
        "group_a", "group_b", *within, "distance"
    )
    return _expand_to_row_pairs(matches_df, df, texts_df, id_col, [*within, text_col])


def find_pairs_by_trigram_overlap(
    df: DataFrame, id_col: str, text_col: str, threshold: Fraction
) -> DataFrame:
    """Find all pairs whose trigram sets have a Jaccard similarity of at least ``threshold``.

    Returns ``id_a`` and ``id_b`` (with ``id_a < id_b``) and ``similarity``. Texts without trigrams
    never match.
    """
    texts_df = _distinct_texts(df.filter(F.length(text_col) >= 3), id_col, [text_col])
    sets_df = materialize(trigrams.build_trigram_sets(texts_df, text_col), "trigrams")
    candidates_df = _find_candidate_pairs(
        trigrams.build_index_signatures(sets_df, threshold),
        trigrams.build_probe_signatures(sets_df, threshold),
        trigrams.may_be_similar(threshold),
    )
    overlaps_df = _join_pair_groups(candidates_df, sets_df).select(
        "group_a",
        "group_b",
        array_size(array_intersect("a.trigrams", "b.trigrams")).alias("shared"),
        (array_size("a.trigrams") + array_size("b.trigrams")).alias("sizes"),
    )
    overlap = col("shared")
    total_size = col("sizes")
    similar_df = prevent_inlining(overlaps_df, "shared").filter(
        trigrams.is_similar(overlap, total_size, threshold)
    )
    matches_df = similar_df.select(
        "group_a", "group_b", (overlap / (total_size - overlap)).alias("similarity")
    )
    exact_df = texts_df.filter("copies > 1").select("group", "group", lit(1.0))
    return _expand_to_row_pairs(
        matches_df.union(exact_df), df, texts_df, id_col, [text_col]
    )


def _distinct_texts(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the row count as ``copies`` and min ID as ``group``."""
    grouped = df.dropna(subset=list(columns)).groupBy(*columns)
    counts_df = grouped.agg(F.min(id_col).alias("group"), count("*").alias("copies"))
    return materialize(repartition_for_explode(counts_df, "group"), "texts")


def _deletion_signatures(
    texts_df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Hash each text with the character or block at position ``gap`` deleted (0 deletes none)."""
    gap, length = col("gap"), F.length(text_col)
    variant = when(gap == 0, col(text_col)).otherwise(
        overlay(text_col, lit(""), gap, 1)
    )
    char_signatures_df = (
        texts_df.filter(length <= LONG_TEXT + 1)
        .withColumn("gap", explode(sequence(lit(0), length)))
        .select(xxhash64(*within, variant).alias("signature"), "group", "gap")
    )

    # Block boundaries depend on the length of a pair's shorter text, which could be either one.
    shorter_length = col("shorter")
    prefix = left(text_col, floor(shorter_length * (gap - 1) / _BLOCKS))
    suffix = right(text_col, shorter_length - floor(shorter_length * gap / _BLOCKS))
    block_signatures_df = (
        texts_df.filter(length > LONG_TEXT)
        .withColumn("shorter", explode(array(length, length - 1).cast("array<long>")))
        .withColumn("gap", explode(sequence(lit(1), lit(_BLOCKS))))
        .select(xxhash64(*within, shorter_length, prefix, suffix), "group", "gap")
    )
    return char_signatures_df.union(block_signatures_df)


def _find_candidate_pairs(
    left_df: DataFrame, right_df: DataFrame, condition: Column
) -> DataFrame:
    """Return the distinct group pairs that share a signature and satisfy ``condition``.

    ``condition`` refers to the left and right columns with the suffixes ``_a`` and ``_b``.
    """

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        non_key_cols = (name for name in df.columns if name != "signature")
        return df.withColumnsRenamed({name: name + suffix for name in non_key_cols})

    # The optimizer estimates an exploded table at its input's size, so prevent a broadcast join.
    joined_df = (
        add_suffix(left_df, "_a")
        .hint("merge")
        .join(add_suffix(right_df, "_b"), "signature")
    )
    return joined_df.filter(condition).select("group_a", "group_b").distinct()


def _join_pair_groups(pairs_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Join each pair to the rows of its two groups, as the struct columns ``a`` and ``b``."""
    structs_df = groups_df.select("group", struct("*"))
    return pairs_df.join(structs_df.toDF("group_a", "a"), "group_a").join(
        structs_df.toDF("group_b", "b"), "group_b"
    )


def _expand_to_row_pairs(
    matches_df: DataFrame,
    df: DataFrame,
    texts_df: DataFrame,
    id_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Expand matches between distinct texts into pairs of the original rows."""
    num_tiles = ceil(col("copies") / COPIES_PER_TILE)
    duplicates_df = texts_df.filter("copies > 1").withColumn("tiles", num_tiles)
    salted_df = join_skewed(df, duplicates_df, columns).select(
        "group", id_col, pmod(xxhash64(id_col), col("tiles"))
    )

    # A text without duplicates has a single row, whose ID is the group ID.
    left_id = coalesce("a", "group_a")
    right_id = when(isnull("tiles"), col("group_b")).otherwise(col("b"))
    extra_cols = [
        name for name in matches_df.columns if name not in ("group_a", "group_b")
    ]
    return (
        matches_df.join(
            duplicates_df.select(col("group").alias("group_b"), "tiles"),
            "group_b",
            "left",
        )
        .join(salted_df.toDF("group_a", "a", "own_tile"), "group_a", "left")
        .withColumn("tile", explode_outer(sequence(lit(0), col("tiles") - 1)))
        .repartition("group_b", "tile")
        .join(salted_df.toDF("group_b", "b", "tile"), ["group_b", "tile"], "left")
        .filter(
            when(col("group_a") == col("group_b"), left_id < right_id).otherwise(
                left_id != right_id
            )
        )
        .select(
            least(left_id, right_id).alias("id_a"),
            greatest(left_id, right_id).alias("id_b"),
            *extra_cols,
        )
    )
