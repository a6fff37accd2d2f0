"""Approximate statistics for staged batches, using one scan and shuffling only sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trim,
    zeroifnull,
)

from contactloom.functions.emails import email_key
from contactloom.functions.text import fold_case, null_if_empty
from contactloom.operators.combine import union_by_name
from contactloom.operators.ordering import add_row_numbers
from contactloom.plans.quality import unpivot_fields

# Sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_distinct_counts(staged_df: DataFrame) -> DataFrame:
    """Estimate each field's distinct count, per batch and overall (null ``batch_no``)."""
    fields = {"email": email_key("email")}
    fields.update({name: trim(name) for name in ("company_name", "city", "department")})
    normalized_df = staged_df.select(
        "batch_no", *(null_if_empty(v).alias(n) for n, v in fields.items())
    )

    def stats_struct(row_count: Column, sketch: Column) -> Column:
        return struct(row_count.alias("rows"), sketch.alias("sketch"))

    per_batch_df = normalized_df.groupBy("batch_no").agg(
        *(
            stats_struct(count(name), hll_sketch_agg(name, SKETCH_BITS)).alias(name)
            for name in fields
        )
    )
    overall_df = per_batch_df.agg(
        *(
            stats_struct(F.sum(f"{n}.rows"), hll_union_agg(f"{n}.sketch")).alias(n)
            for n in fields
        )
    )
    per_field_df = union_by_name([per_batch_df, overall_df]).unpivot(
        "batch_no", list(fields), "field_name", "tally"
    )
    return per_field_df.select(
        "batch_no",
        "field_name",
        zeroifnull("tally.rows").alias("filled_rows"),
        hll_sketch_estimate("tally.sketch").alias("distinct_estimate"),
    )


def find_frequent_values(staged_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find emails, phones and companies in at least ``min_share`` of a field's non-empty rows.

    The sketch's error is less than a quarter of ``min_share``, and the cutoff is three quarters of
    it. Every qualifying value is therefore returned, and none below half of ``min_share``.
    """
    fields = ("email", "phone1", "phone2", "company_name")
    k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    top_k = call_function("approx_top_k", "value", lit(k), lit(max_items_tracked))
    return (
        unpivot_fields(staged_df, {name: fold_case(trim(name)) for name in fields})
        .filter(col("value") != "")
        .groupBy("field_name")
        .agg(top_k.alias("top"), count("*").alias("filled_rows"))
        .select(
            "field_name",
            inline("top").alias("field_value", "count_estimate"),
            "filled_rows",
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("filled_rows"))
    )


def estimate_batch_overlaps(staged_df: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the emails in each pair of batches."""
    sketch = theta_sketch_agg(null_if_empty(email_key("email")), SKETCH_BITS)
    batches_df = add_row_numbers(
        staged_df.groupBy("batch_no").agg(sketch.alias("sketch")), ["batch_no"], "n"
    )
    earlier_df = batches_df.toDF("batch_a", "sketch_a", "n")
    later_df = (
        batches_df.toDF("batch_b", "sketch_b", "own")
        .filter(col("own") > 1)
        .withColumn("n", explode(sequence(lit(1), col("own") - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return earlier_df.join(later_df, "n").select(
        "batch_a",
        "batch_b",
        union_size.alias("union_estimate"),
        least(intersection_size, union_size).alias("shared_estimate"),
    )
