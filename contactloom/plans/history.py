"""How the directory changes over time, which its overwritten tables no longer show.

An email has at most one survivor per batch, so the windows here are as long as the series of
batches, however often the email was staged.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from contactloom.functions.json_text import json_object
from contactloom.functions.text import names_where
from contactloom.model import TABLES, Directory
from contactloom.operators.combine import deal_out, stack
from contactloom.operators.constraints import Table
from contactloom.plans.loads import Load
from contactloom.plans.views import CONTACT_VALUES, LOCATION_COLUMNS, flat_contacts

TRACKED = (*CONTACT_VALUES, *LOCATION_COLUMNS)


def _in_load_order() -> WindowSpec:
    return Window.partitionBy("email").orderBy(asc_nulls_first("step"))


def _transitions(load: Load, directory: Directory) -> DataFrame:
    """A contact's tracked values ``before`` and ``after`` each write; the stored state is first."""
    stored = flat_contacts(directory, "updated_at").withColumnRenamed(
        "updated_at", "written_at"
    )
    states = stack([stored, load.written_contacts()])
    return states.select(
        "email", "step", "written_at", struct(*TRACKED).alias("after")
    ).withColumn("before", lag("after").over(_in_load_order()))


def change_feed(load: Load, directory: Directory) -> DataFrame:
    """Per batch and written email: ``insert``, ``update`` with its fields, or ``unchanged``."""
    before, after = col("before"), col("after")
    changed = names_where(
        {name: ~before[name].eqNullSafe(after[name]) for name in TRACKED}
    )
    kind = (
        when(before.isNull(), "insert")
        .when(before == after, "unchanged")
        .otherwise("update")
    )
    return (
        _transitions(load, directory)
        .filter(isnotnull("step"))
        .select(
            col("step").alias("batch_no"),
            "email",
            kind.alias("change_type"),
            when(before.isNotNull(), changed).alias("changed_fields"),
        )
    )


def contact_versions(load: Load, directory: Directory) -> DataFrame:
    """Every version of every contact, with the period in which it held."""
    return (
        _transitions(load, directory)
        .filter(~col("after").eqNullSafe(col("before")))
        .select(
            "email",
            row_number().over(_in_load_order()).alias("version_no"),
            "after.*",
            col("written_at").alias("valid_from"),
            lead("written_at").over(_in_load_order()).alias("valid_to"),
        )
    )


def reverted_contacts(load: Load, directory: Directory) -> DataFrame:
    """The writes that put a contact back to a version it had left: the mark of an outdated list.

    ``restored_version`` is the latest earlier version with the same values.
    """
    same_values = Window.partitionBy("email", *TRACKED).orderBy("version_no")
    return (
        contact_versions(load, directory)
        .select(
            "email",
            "version_no",
            lag("version_no").over(same_values).alias("restored_version"),
            lag("valid_to").over(same_values).alias("outdated_since"),
            col("valid_from").alias("reverted_at"),
        )
        .filter(isnotnull("restored_version"))
    )


def table_differences(
    before: Directory, after: Directory, *row_counts: Mapping[str, int]
) -> DataFrame:
    """Every row that differs between two versions of the tables, for systems that mirror them.

    ``change_type`` is insert, update or delete; ``old_row`` and ``new_row`` are JSON, or null.
    The ``row_counts`` noted with either version bound the rows that one task compares.
    """
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )

    def differences(table: Table) -> DataFrame:
        key = list(table.unique_keys[0])
        whole = struct(*table.columns)
        larger = max((counts.get(table.name, 0) for counts in row_counts), default=0)
        return (
            deal_out(
                before[table.name].select(*key, whole.alias("old")), key, 2 * larger
            )
            .join(after[table.name].select(*key, whole.alias("new")), key, "full")
            .filter(~old.eqNullSafe(new))
            .select(
                lit(table.name).alias("table_name"),
                change_type.alias("change_type"),
                json_object(old).alias("old_row"),
                json_object(new).alias("new_row"),
            )
        )

    return stack(map(differences, TABLES.values()))
