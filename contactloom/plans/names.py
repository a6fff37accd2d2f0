"""Resolve the natural keys in a set of changes to ids, for all tables in one pass.

The stored tables are first filtered to the requested keys with a semi-join on key hashes. The
hashes are materialized beforehand so that Spark knows their size. A small set is broadcast, which
avoids shuffling any stored table. A large set is repartitioned, so that no single task has to sort
it all to join with a small table. The result is the same either way.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, upper, xxhash64

from contactloom.functions.text import fold_case
from contactloom.model import TABLES, Directory, with_parent_tables
from contactloom.operators.combine import repartition_by_row_count, union_by_name
from contactloom.operators.concurrency import run_concurrently
from contactloom.operators.ordering import add_group_row_numbers
from contactloom.operators.scratch import materialize
from contactloom.plans.views import NATURAL_KEYS, get_id_mapping

_NATURAL_KEY_COLUMNS = ("table", "key_0", "key_1")

# Writes that reference a row without inserting it, mapped to (referenced table, key column).
_KEY_REFERENCES = {
    "cities": ("states", "state"),
    "addresses": ("contacts", "email"),
    "phones": ("contacts", "email"),
    "memberships": ("contacts", "email_key"),
}


class KeyResolver:
    """Resolves the natural keys in the changes to ids. New rows get gapless ids by first step.

    State codes match stored rows case-insensitively. The resolved contacts include those whose
    email differs from a referenced one only in case, because memberships also apply to them.

    Changes are ``closed`` if they write every row that they reference, which avoids a separate
    lookup of the references.
    """

    def __init__(
        self, stored: Directory, changes: Mapping[str, DataFrame], closed: bool = False
    ):
        tables = [name for name in with_parent_tables(changes) if name in NATURAL_KEYS]
        results = run_concurrently(
            stored["states"].sparkSession,
            {
                "names": lambda: _resolve_keys(stored, changes, tables, closed),
                "highest": lambda: stored.highest_ids(tables),
            },
        )
        new_keys = (
            results["names"]
            .filter(isnull("id"))
            .select(*_NATURAL_KEY_COLUMNS, "added_in")
        )
        new_rows = add_group_row_numbers(
            new_keys,
            "table",
            ["added_in", *_NATURAL_KEY_COLUMNS[1:]],
            "id",
            results["highest"],
        )
        self._rows = union_by_name(
            [results["names"].filter(isnotnull("id")).drop("added_in"), new_rows]
        )

    def of(self, table: str, *extra_columns: str) -> DataFrame:
        """Return a table's ids and natural keys, optionally with ``added_in`` or ``created_at``."""
        keys = (
            col(column).alias(key)
            for column, key in zip(_NATURAL_KEY_COLUMNS[1:], NATURAL_KEYS[table])
        )
        df = self._rows.filter(col("table") == table)
        return df.select(
            col("id").alias(TABLES[table].id_column), *keys, *extra_columns
        )


def _resolve_keys(
    stored: Directory, changes: Mapping[str, DataFrame], tables: list[str], closed: bool
) -> DataFrame:
    written_keys = (
        _select_key_columns(name, changes[name], "step")
        for name in tables
        if name in changes
    )
    null_key_columns = [
        lit(None).cast("string").alias(column) for column in _NATURAL_KEY_COLUMNS
    ]
    referenced_keys = (
        changes[name].select(_hash_key(*reference), *null_key_columns, "step")
        for name, reference in _KEY_REFERENCES.items()
        if name in changes and not closed
    )
    first_steps = (
        union_by_name([*written_keys, *referenced_keys])
        .groupBy("hash", *_NATURAL_KEY_COLUMNS)
        .agg(F.min("step"))
    )
    requested_keys = materialize(
        first_steps.toDF("hash", *_NATURAL_KEY_COLUMNS, "step"), "wanted"
    )

    stored_keys = union_by_name(_get_stored_keys(stored, name) for name in tables)
    hashes = repartition_by_row_count(
        requested_keys.select("hash"), ["hash"], requested_keys.count()
    )
    combined_keys = union_by_name(
        [
            requested_keys.dropna(subset="table"),
            stored_keys.join(hashes, "hash", "left_semi"),
        ]
    )
    resolved = combined_keys.groupBy(*_NATURAL_KEY_COLUMNS).agg(
        F.min("id").alias("id"),
        F.min("created_at").alias("created_at"),
        F.min("step").alias("added_in"),
    )
    return materialize(resolved, "names")


def _get_stored_keys(stored: Directory, table: str) -> DataFrame:
    if table == "contacts":
        df = stored[table]
    else:
        df = get_id_mapping(stored, table).withColumn(
            "created_at", lit(None).cast("timestamp")
        )
    if "state" in df.columns:
        df = df.withColumn("state", upper("state"))
    return _select_key_columns(
        table, df, col(TABLES[table].id_column).alias("id"), "created_at"
    )


def _select_key_columns(
    table: str, df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    keys = NATURAL_KEYS[table]
    key_values = (lit(table), *map(col, keys), lit(""))
    key_columns = (
        value.alias(column) for column, value in zip(_NATURAL_KEY_COLUMNS, key_values)
    )
    return df.select(*key_columns, _hash_key(table, *keys), *extra_columns)


def _hash_key(table: str, *keys: str) -> Column:
    normalized_keys = map(fold_case, keys) if table == "contacts" else keys
    return xxhash64(lit(table), *normalized_keys).alias("hash")
