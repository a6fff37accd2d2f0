"""Denormalized views of the directory, with surrogate ids resolved to natural keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from contactloom.model import FLAT_FIELDS, PHONE_KINDS, Directory

FLAT_VIEW = "contacts_flat"

PERSON_COLUMNS = (
    "contact_id",
    "first_name",
    "last_name",
    "email",
    "company",
    "department",
)
CONTACT_VALUES = ("first_name", "last_name", "company", "department")
LOCATION_COLUMNS = ("address", "zip", "city", "state")

# Natural key of each table, using the flat view's column names.
NATURAL_KEYS = {
    "states": ["state"],
    "cities": ["state", "city"],
    "companies": ["company"],
    "departments": ["department"],
    "contacts": ["email"],
}


def get_id_mapping(directory: Directory, table: str) -> DataFrame:
    """Return a table's surrogate id and natural key columns."""
    df = directory[table]
    match table:
        case "states":
            return df.select("state_id", col("code").alias("state"))
        case "cities":
            # Safe to broadcast: unique two-letter codes limit the states to 2,704 small rows.
            joined = df.join(broadcast(get_id_mapping(directory, "states")), "state_id")
            return joined.select("city_id", col("name").alias("city"), "state")
        case "companies":
            return df.select("company_id", col("name").alias("company"))
        case "departments":
            return df.select("department_id", col("name").alias("department"))
        case "contacts":
            return df.select("contact_id", "email")
    raise ValueError(f"{table} has no id of its own")


def with_employer(contacts: DataFrame, directory: Directory) -> DataFrame:
    """Add the ``company`` and ``department`` names by joining on their ids."""
    return contacts.join(
        get_id_mapping(directory, "companies"), "company_id", "left"
    ).join(get_id_mapping(directory, "departments"), "department_id", "left")


def build_people_view(directory: Directory, *extra_columns: str) -> DataFrame:
    """Return the client-facing contact columns, plus ``extra_columns`` from the contacts table."""
    return with_employer(directory["contacts"], directory).select(
        *PERSON_COLUMNS, *extra_columns
    )


def build_locations_view(directory: Directory, *extra_columns: str) -> DataFrame:
    """Return each address with its city name and state code, both null if it has no city."""
    joined = directory["addresses"].join(
        get_id_mapping(directory, "cities"), "city_id", "left"
    )
    return joined.select("contact_id", *LOCATION_COLUMNS, *extra_columns)


def get_addresses_by_email(directory: Directory) -> DataFrame:
    """Return each contact's id, email and location columns, which are null without an address."""
    return get_id_mapping(directory, "contacts").join(
        build_locations_view(directory), "contact_id", "left"
    )


def get_phones_by_email(directory: Directory) -> DataFrame:
    """Return each phone with its contact's email."""
    return get_id_mapping(directory, "contacts").join(directory["phones"], "contact_id")


def flatten_contacts(directory: Directory, *extra_columns: str) -> DataFrame:
    """Return every contact, left-joined to its company, primary department and location."""
    joined = build_people_view(directory, *extra_columns).join(
        build_locations_view(directory), "contact_id", "left"
    )
    return joined.select(*PERSON_COLUMNS, *LOCATION_COLUMNS, *extra_columns)


def register_flat_view(directory: Directory) -> DataFrame:
    """Register the flat view as the temporary view ``contacts_flat`` and return it."""
    flat_view = flatten_contacts(directory)
    flat_view.createOrReplaceTempView(FLAT_VIEW)
    return flat_view


def flatten_with_main_phones(directory: Directory, *extra_columns: str) -> DataFrame:
    """Return the flat view plus ``principal_phone`` and ``alterno_phone``.

    This covers every field that a load can write.
    """
    kinds = list(PHONE_KINDS.values())
    kind, number = col("kind"), col("number")
    main_phones = (
        directory["phones"]
        .filter(kind.isin(kinds))
        .groupBy("contact_id")
        .agg(
            *(
                F.max(when(kind == name, number)).alias(f"{name}_phone")
                for name in kinds
            )
        )
    )
    joined = flatten_contacts(directory, *extra_columns).join(
        main_phones, "contact_id", "left"
    )
    return joined.select(
        *PERSON_COLUMNS, *LOCATION_COLUMNS, *main_phones.columns[1:], *extra_columns
    )


def _collect_phone_lists(directory: Directory) -> DataFrame:
    sorted_phones = sort_array(collect_list(struct("kind", "number")))
    return (
        directory["phones"].groupBy("contact_id").agg(sorted_phones.alias("phone_list"))
    )


def flatten_with_phone_text(directory: Directory, *extra_columns: str) -> DataFrame:
    """Return the flat view plus ``phone_list``, formatted as ``kind=number;...``.

    This covers every field that requests can write.
    """
    entries = transform(
        "phone_list", lambda phone: concat_ws("=", phone.kind, phone.number)
    )
    formatted_phones = _collect_phone_lists(directory).withColumn(
        "phone_list", array_join(entries, ";")
    )
    return flatten_contacts(directory, *extra_columns).join(
        formatted_phones, "contact_id", "left"
    )


def build_contact_cards(directory: Directory) -> DataFrame:
    """Return the flat view plus the sorted, possibly empty arrays ``phone_list``, ``member_of``."""
    member_of = (
        directory["memberships"]
        .join(get_id_mapping(directory, "departments"), "department_id")
        .groupBy("contact_id")
        .agg(sort_array(collect_list("department")).alias("member_of"))
    )
    return (
        flatten_contacts(directory)
        .join(_collect_phone_lists(directory), "contact_id", "left")
        .join(member_of, "contact_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("phone_list", "member_of")}
        )
    )


def build_affiliations(directory: Directory) -> DataFrame:
    """Return each contact-department pair with its ``is_primary`` and ``is_member`` flags."""
    key_columns = ("contact_id", "department_id")
    primary = directory["contacts"].filter(isnotnull("department_id"))
    affiliations = primary.select(*key_columns, lit(True).alias("primary")).union(
        directory["memberships"].select(*key_columns, lit(False))
    )
    return affiliations.groupBy(*key_columns).agg(
        F.max("primary").alias("is_primary"), (~F.min("primary")).alias("is_member")
    )


def to_load_format(directory: Directory) -> DataFrame:
    """Convert the directory to the load input schema, with one row per contact and department."""
    departments = (
        build_affiliations(directory)
        .join(get_id_mapping(directory, "departments"), "department_id")
        .select("contact_id", "department")
    )
    phone_columns = {f"{kind}_phone": column for column, kind in PHONE_KINDS.items()}
    return (
        flatten_with_main_phones(directory)
        .drop("department")
        .withColumnsRenamed({"company": "company_name", **phone_columns})
        .join(departments, "contact_id", "left")
        .select(*FLAT_FIELDS)
    )
