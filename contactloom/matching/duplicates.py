"""Deduplicate contacts and companies whose spelling variations pass exact-key uniqueness checks."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from contactloom.functions.text import (
    extract_digits,
    fold_case,
    letters_and_digits,
    strip_punctuation,
)
from contactloom.model import CONTACTS, PHONE_KINDS, Directory, get_child_references
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.components import (
    connected_components,
    edges_from_shared_keys,
)
from contactloom.operators.scratch import materialize
from contactloom.operators.similarity import (
    find_pairs_by_trigram_overlap,
    find_pairs_within_one_edit,
)
from contactloom.operators.upsert import build_tombstones

# Limits for treating a phone number as personal, which exclude switchboards and placeholders.
MIN_PERSONAL_DIGITS = 7
MAX_CONTACTS_PER_PERSONAL_NUMBER = 10

COMPANY_SIMILARITY_THRESHOLD = Fraction(4, 5)


def _find_linked_contacts(directory: Directory) -> DataFrame:
    """Return ``contact_id``, ``cluster_id`` and ``cluster_size`` for contacts with a duplicate."""
    contacts = directory["contacts"]
    contact_numbers = (
        directory["phones"]
        .select("contact_id", extract_digits("number").alias("number"))
        .filter(length("number") >= MIN_PERSONAL_DIGITS)
        .distinct()
    )
    contact_numbers = materialize(contact_numbers, "numbers")
    shared_numbers = (
        contact_numbers.groupBy("number")
        .count()
        .filter(col("count").between(2, MAX_CONTACTS_PER_PERSONAL_NUMBER))
    )
    phone_keys = (
        join_skewed(contact_numbers, shared_numbers, ["number"], "left_semi")
        .join(contacts.filter(col("first_name") != ""), "contact_id")
        .select("contact_id", "number", fold_case("first_name").alias("first_name"))
    )
    email_keys = contacts.select("contact_id", fold_case("email").alias("email"))
    edges = union_by_name(
        edges_from_shared_keys(match_keys, "contact_id", match_keys.columns[1:])
        for match_keys in (phone_keys, email_keys)
    )
    return connected_components(edges).toDF("contact_id", "cluster_id", "cluster_size")


def cluster_contacts(directory: Directory) -> DataFrame:
    """Assign each contact to a cluster, identified by its smallest contact id.

    Two contacts are linked if their emails differ only in case, or if they share a personal phone
    number and a first name. Clusters are the connected components of these links.
    """
    clustered = directory["contacts"].join(
        _find_linked_contacts(directory), "contact_id", "left"
    )
    return clustered.select(
        "contact_id",
        coalesce("cluster_id", "contact_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def select_survivors(directory: Directory) -> DataFrame:
    """Return each duplicated contact with its ``precedence`` and its survivor's id, ``kept_id``.

    The most recently updated contact in a cluster survives, with ties broken by the lowest id.
    """
    precedence = struct((-unix_micros("updated_at")).alias("age"), "contact_id")
    members = (
        _find_linked_contacts(directory)
        .join(directory["contacts"], "contact_id")
        .select("contact_id", "cluster_id", precedence.alias("precedence"))
    )
    survivors = members.groupBy("cluster_id").agg(
        F.min("precedence")["contact_id"].alias("kept_id")
    )
    return materialize(
        join_skewed(members, survivors, ["cluster_id"]).drop("cluster_id"), "keepers"
    )


def build_contact_merge_patches(
    directory: Directory, survivor_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Build patches that delete duplicate contacts and reassign their child rows to the survivors.

    On a primary key conflict, keep the row from the contact that sorts first by ``precedence``.
    """
    duplicates = survivor_mapping.filter(col("contact_id") != col("kept_id"))
    patches = {"contacts": build_tombstones(duplicates, ["contact_id"])}
    for child, _ in get_child_references("contacts"):
        child_rows = directory[child.name]
        reassigned_rows = (
            child_rows.join(survivor_mapping, "contact_id")
            .withColumn("contact_id", col("kept_id"))
            .groupBy(*child.unique_keys[0])
            .agg(min_by(struct(*child.columns), "precedence").alias("first"))
            .select("first.*")
        )
        stale_rows = child_rows.join(duplicates, "contact_id", "left_semi")
        patches[child.name] = union_by_name(
            [reassigned_rows, build_tombstones(stale_rows, child.unique_keys[0])]
        )
    return patches


def build_contact_merge_report(
    before: Directory, after: Directory, survivor_mapping: DataFrame
) -> DataFrame:
    """Report each surviving contact's merge count, address source, phones and membership count."""
    address_owners = before["addresses"].select(
        "contact_id", col("contact_id").alias("owner")
    )
    address_precedence = when(isnotnull("owner"), struct("precedence"))
    lineage = (
        before["contacts"]
        .join(survivor_mapping, "contact_id", "left")
        .join(address_owners, "contact_id", "left")
        .groupBy(coalesce("kept_id", "contact_id").alias("contact_id"))
        .agg(
            count("*").alias("merged_contacts"),
            min_by("owner", address_precedence).alias("address_from"),
        )
    )
    principal_phone = when(col("kind") == PHONE_KINDS["phone1"], col("number"))
    phone_summary = (
        after["phones"]
        .groupBy("contact_id")
        .agg(
            F.max(principal_phone).alias("principal_phone"),
            count("*").alias("phone_count"),
        )
    )
    membership_counts = after["memberships"].distinct().groupBy("contact_id").count()
    return (
        after["contacts"]
        .select("contact_id", "email")
        .join(lineage, "contact_id")
        .join(phone_summary, "contact_id", "left")
        .join(
            membership_counts.withColumnRenamed("count", "membership_count"),
            "contact_id",
            "left",
        )
        .fillna(0, ["phone_count", "membership_count"])
    )


def find_similar_contact_names(directory: Directory) -> DataFrame:
    """Find pairs of contacts in the same city whose full names are within edit distance 1."""
    full_name = fold_case(concat_ws(" ", "first_name", "last_name"))
    candidates = (
        directory["contacts"]
        .filter((col("first_name") != "") & (col("last_name") != ""))
        .join(directory["addresses"].filter(isnotnull("city_id")), "contact_id")
        .select("contact_id", "city_id", full_name.alias("name"))
    )
    pairs = find_pairs_within_one_edit(
        candidates, "contact_id", "name", within=["city_id"]
    )
    return pairs.toDF("contact_id_a", "contact_id_b", "city_id", "distance")


def find_similar_company_names(
    directory: Directory, threshold: Fraction = COMPANY_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of companies by trigram similarity of their names, ignoring case and punctuation."""
    names = directory["companies"].withColumn("name", letters_and_digits("name"))
    pairs = find_pairs_by_trigram_overlap(names, "company_id", "name", threshold)
    return pairs.toDF("company_id_a", "company_id_b", "similarity")


def find_company_name_variants(directory: Directory) -> DataFrame:
    """Find companies whose name differs from another's only in case, spacing or punctuation.

    ``kept_id`` is the variant with the most contacts, with ties broken by the lowest id. Fuzzy
    matches are left for manual review; see :func:`find_similar_company_names`.
    """
    contact_counts = (
        directory["contacts"].groupBy("company_id").agg(count("*").alias("contacts"))
    )
    normalized = (
        directory["companies"]
        .join(contact_counts, "company_id", "left")
        .fillna({"contacts": 0})
        .withColumn("plain", strip_punctuation("name"))
        .filter(col("plain") != "")
    )
    top_ranked = F.min(struct(-col("contacts"), "company_id", "name"))
    survivors = normalized.groupBy("plain").agg(
        top_ranked["company_id"].alias("kept_id"), top_ranked["name"].alias("kept_name")
    )
    variants = join_skewed(normalized, survivors, ["plain"]).filter(
        "company_id != kept_id"
    )
    return variants.select("company_id", "name", "kept_id", "kept_name", "contacts")


def build_company_merge_patches(
    directory: Directory, variants: DataFrame, updated_at: datetime
) -> dict[str, DataFrame]:
    """Build patches that delete company variants and reassign their contacts at ``updated_at``."""
    reassigned = join_skewed(directory["contacts"], variants, ["company_id"])
    reassigned = reassigned.withColumns(
        {"company_id": col("kept_id"), "updated_at": lit(updated_at)}
    )
    return {
        "companies": build_tombstones(variants, ["company_id"]),
        "contacts": reassigned.select(*CONTACTS.columns),
    }
