"""Character trigram sets and their signatures, such that similar sets share at least one.

Sets are similar if their Jaccard similarity meets a threshold. Short texts use prefix signatures,
built from combinations of their rarest trigrams. Long texts all have some rare trigrams in common,
so they use partition signatures instead.
"""

from fractions import Fraction
from itertools import count
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from contactloom.operators.combine import join_skewed, repartition_for_explode

# A prefix signature combines up to _MAX_WIDTH trigrams, or fewer if the text would exceed the
# signature budget. Texts too long even for a width of two use partition signatures, with a number
# of parts that grows in geometric steps.
_MAX_WIDTH = 4
_SIGNATURE_BUDGET = 130
_PARTS_GROWTH_FACTOR = 1.2


def build_trigram_sets(texts_df: DataFrame, text_col: str) -> DataFrame:
    """Return each ``group`` with its hashed ``trigrams``, rarest first, and their ``bitmap``."""
    distinct_trigrams = array_distinct(
        regexp_extract_all(text_col, lit("(?s)(?=(.{3}))."), 1)
    )
    trigrams_df = texts_df.select("group", explode(distinct_trigrams).alias("run"))
    trigrams_df = trigrams_df.select("group", xxhash64("run").alias("trigram"))
    frequencies_df = trigrams_df.groupBy("trigram").agg(F.count("*").alias("uses"))
    return (
        repartition_for_explode(
            join_skewed(trigrams_df, frequencies_df, ["trigram"]), "group"
        )
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("uses", "trigram")))["trigram"].alias(
                "trigrams"
            ),
            expr("bit_xor(shiftleft(1L, CAST(trigram & 63 AS INT)))").alias("bitmap"),
        )
    )


def build_probe_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the signatures each set uses to look up candidates of equal or smaller size."""
    scheme = _signature_scheme(array_size("trigrams"), threshold)
    return _build_signatures(
        sets_df.select("*", inline(array(scheme))), spare=1 - threshold
    )


def build_index_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the signatures that index each set, for every scheme a probing set might use."""
    size = array_size("trigrams")
    probe_sizes = sequence(size, _multiply_and_floor(size, 1 / threshold))
    schemes = array_distinct(
        transform(probe_sizes, lambda s: _signature_scheme(s, threshold))
    )
    return _build_signatures(
        sets_df.select("*", inline(schemes)), spare=(1 - threshold) / (1 + threshold)
    )


def may_be_similar(threshold: Fraction) -> Column:
    """Return a cheap prefilter on the signatures of a smaller (``_a``) and larger (``_b``) set.

    Each bit that differs between the bitmaps implies a trigram that is in only one of the sets.
    """
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("group_a") < col("group_b"))
    )
    hamming_distance = bit_count(col("bitmap_a").bitwiseXOR(col("bitmap_b")))
    max_overlap = least("reach_a", "reach_b", (size_a + size_b - hamming_distance) / 2)
    return is_ordered & is_similar(max_overlap, size_a + size_b, threshold)


def is_similar(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    """Check whether the Jaccard similarity meets the threshold, without using division."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _build_signatures(sets_df: DataFrame, spare: Fraction) -> DataFrame:
    """Build each set's signatures by its scheme. ``reach`` is a signature's maximum overlap."""
    short_df = sets_df.filter(isnotnull("width"))
    long_df = sets_df.filter(isnotnull("parts"))
    size = array_size("trigrams")
    columns = ["signature", "group", "bitmap", size.alias("size")]
    max_overlap = (size - col("skipped")).alias("reach")
    prefix_df = _prefix_signatures(short_df, spare).select(*columns, max_overlap)
    return prefix_df.union(_partition_signatures(long_df).select(*columns, size))


def _prefix_signatures(sets_df: DataFrame, spare: Fraction) -> DataFrame:
    """Hash each combination of ``width`` trigrams that skips at most a ``spare`` fraction of a set.

    The rarest trigrams shared by two similar sets form such a combination in both (the k-wise
    prefix filter of Wang et al., SIGMOD 2016).
    """
    size = array_size("trigrams")
    width = col("width")
    skipped = col("skipped")
    max_skipped = least(_multiply_and_floor(size, spare), size - width)
    signatures_df = sets_df.withColumns(
        {"skipped": lit(0), "signature": width.cast("long")}
    )
    for depth in range(_MAX_WIDTH):
        is_within_width = width > depth
        skip_counts = sequence(
            skipped, when(is_within_width, max_skipped).otherwise(skipped)
        )
        trigram = when(is_within_width, get("trigrams", skipped + depth))
        signatures_df = signatures_df.withColumn("skipped", explode(skip_counts))
        signatures_df = signatures_df.withColumn(
            "signature", xxhash64("signature", trigram)
        )
    return signatures_df


def _partition_signatures(sets_df: DataFrame) -> DataFrame:
    """Hash-partition the trigrams into ``parts``; hash each part and its one-trigram deletions.

    Two similar sets differ by fewer than two trigrams per part on average, so some part differs by
    at most one (Deng et al., VLDB 2015). For long texts, this is far more selective than a prefix
    filter.
    """

    def part_index(trigram: Column) -> Column:
        return pmod(trigram, col("parts"))

    part_trigrams = F.filter(
        "trigrams", lambda trigram: part_index(trigram) == col("part")
    )
    zero = lit(0).cast("long")
    part_hash = aggregate("members", zero, lambda acc, trigram: acc.bitwiseXOR(trigram))
    signature = xxhash64("parts", "part", col("content").bitwiseXOR(col("left_out")))
    return (
        sets_df.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn("members", part_trigrams)
        .withColumn("content", part_hash)
        .withColumn("left_out", explode(array_append("members", zero)))
        .withColumn("signature", signature)
    )


def _signature_scheme(larger_size: Column, threshold: Fraction) -> Column:
    """Choose a prefix ``width``, or else a number of ``parts``, from a pair's larger set size."""
    max_skipped = _multiply_and_floor(larger_size, 1 - threshold)
    width = lit(None)
    for candidate_width in range(2, _MAX_WIDTH + 1):
        skip_limit = next(
            n
            for n in count()
            if comb(n + candidate_width, candidate_width) > _SIGNATURE_BUDGET
        )
        capped_width = least(lit(candidate_width), larger_size - max_skipped)
        width = when(max_skipped < skip_limit, capped_width).otherwise(width)

    # Extra parts do not affect correctness, so round up to limit the number of distinct schemes.
    min_parts = _multiply_and_floor(larger_size, (1 - threshold) / (1 + threshold)) + 1
    num_parts = ceil(
        F.pow(_PARTS_GROWTH_FACTOR, ceil(log(_PARTS_GROWTH_FACTOR, min_parts)))
    )
    return struct(width.alias("width"), when(width.isNull(), num_parts).alias("parts"))


def _multiply_and_floor(value: Column, factor: Fraction) -> Column:
    return floor(value * factor.numerator / factor.denominator).cast("int")
