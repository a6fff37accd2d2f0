"""Contact counts by location and by department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    when,
)

from contactloom.model import Directory
from contactloom.operators.combine import union_by_name
from contactloom.plans import views


def count_by_location(directory: Directory) -> DataFrame:
    """Count contacts, distinct companies and contacts with a phone by city, state and overall."""
    has_phone_df = (
        directory["phones"].select("contact_id", lit(1).alias("has_phone")).distinct()
    )
    city_company_df = (
        directory["contacts"]
        .join(directory["addresses"], "contact_id", "left")
        .join(has_phone_df, "contact_id", "left")
        .groupBy("city_id", "company_id")
        .agg(count("*").alias("contacts"), count("has_phone").alias("reachable"))
        .join(views.get_id_mapping(directory, "cities"), "city_id", "left")
    )
    level = grouping_id()
    rollup_df = city_company_df.rollup("state", "city").agg(
        when(level == 0, "city")
        .when(level == 1, "state")
        .otherwise("all")
        .alias("scope"),
        F.sum("contacts").alias("contact_count"),
        count_distinct("company_id").alias("company_count"),
        F.sum("reachable").alias("with_phone"),
    )

    # A rollup of empty input has no grand total row, so always union in a row of zeros.
    count_cols = ("contact_count", "company_count", "with_phone")
    zeros_df = city_company_df.sparkSession.range(1).select(
        lit("all").alias("scope"), *(lit(0).alias(name) for name in count_cols)
    )
    totals = (F.sum(name).alias(name) for name in count_cols)
    return (
        union_by_name([rollup_df, zeros_df])
        .groupBy("scope", "state", "city")
        .agg(*totals)
    )


def count_by_department(directory: Directory) -> DataFrame:
    """Count primary, member, primary-only and shared contacts per company and department."""
    has_multiple_departments = (F.min("department_id") < F.max("department_id")).alias(
        "has_several"
    )
    membership_flags_df = (
        directory["memberships"].groupBy("contact_id").agg(has_multiple_departments)
    )
    contacts_df = directory["contacts"].select("contact_id", "company_id")
    is_primary = col("is_primary")
    is_member = col("is_member")
    conditions = {
        "primary_count": is_primary,
        "member_count": is_member,
        "primary_only": is_primary & ~is_member,
        "shared_members": is_member & col("has_several"),
    }
    counts_df = (
        views.build_affiliations(directory)
        .join(contacts_df.join(membership_flags_df, "contact_id", "left"), "contact_id")
        .groupBy("company_id", "department_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    return views.with_employer(counts_df, directory).select(
        "company", "department", *conditions
    )
