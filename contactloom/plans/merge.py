"""Merge changes into the directory. This is the final stage for both loads and requests.

*Changes* map a table name to its pending writes. They use natural keys rather than ids, and every
row has a ``step`` that orders it, such as its batch number or its position in the request log:

===========  ==================================================================================
states       state. Inserts the state. An optional name, if not null, also renames it.
cities       state, city. Inserts the city.
companies    company. Inserts the company.
departments  department. Inserts the department.
contacts     email, first_name, last_name, company, department, written_at. Upserts the contact.
             An optional updated_at is stored instead of written_at.
addresses    email, address, zip, city, state. Replaces the contact's address.
phones       email, kind, number. Upserts the contact's number of that kind.
memberships  email_key, department. Adds it to every contact with that key as of that step.
===========  ==================================================================================

All steps are merged in one pass, with the same result as applying them sequentially, so a thousand
small files cost no more than one large one.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from contactloom.functions.text import fold_case
from contactloom.model import TABLES, Directory
from contactloom.operators.combine import join_skewed
from contactloom.operators.upsert import deduplicate_writes
from contactloom.plans.names import KeyResolver
from contactloom.plans.views import NATURAL_KEYS

Changes = Mapping[str, DataFrame]

# Tables whose stored rows are never updated by a merge.
_INSERT_ONLY_TABLES = frozenset({"cities", "companies", "departments", "memberships"})

_STEP_COLUMNS = ("added_in", "first_written_in", "written_in")


class Merge:
    """The rows that a set of changes inserts or updates in the ``stored`` directory.

    Ids for new rows are assigned on construction; everything else is lazy. The changes of a load
    are ``closed``: they also write every contact and state that they reference.
    """

    def __init__(self, stored: Directory, changes: Changes, closed: bool = False):
        self.stored, self.changes = stored, changes
        self._names = KeyResolver(stored, changes, closed) if changes else None

    def ids(self, table: str) -> DataFrame:
        """Return the id, natural key and ``added_in`` of every row that the changes reference."""
        return self._names.of(table, "added_in")

    def only_inserts(self, table: str) -> bool:
        """Return whether the table's changes are insert-only and can therefore be appended."""
        if table == "states":
            return "name" not in self.changes[table].columns
        return table in _INSERT_ONLY_TABLES

    def changed(self, table: str) -> DataFrame:
        """Return the rows to write, with the table's columns and the steps that produced them.

        ``added_in`` is the step that inserted a row, or null for a stored row. Addresses and phones
        are written without reading the stored rows, so they have ``first_written_in`` instead.
        For tables that allow updates, ``written_in`` is the last step that wrote the row.
        """
        df = {
            "states": self._states,
            "cities": self._cities,
            "companies": partial(self._new_names, "companies"),
            "departments": partial(self._new_names, "departments"),
            "contacts": self._contacts,
            "addresses": self._addresses,
            "phones": self._phones,
            "memberships": self._memberships,
        }[table]()
        return df.select(
            *TABLES[table].columns, *(c for c in _STEP_COLUMNS if c in df.columns)
        )

    def added(self, table: str, changed: DataFrame | None = None) -> DataFrame:
        """Return the rows that the changes insert, with ``added_in``.

        If the table's ``changed`` rows are already written, pass them to avoid recomputing them.
        """
        df = self.changed(table) if changed is None else changed
        if table in ("addresses", "phones"):
            join_keys = list(TABLES[table].unique_keys[0])
            new_rows = df.join(
                self.stored[table].join(df, join_keys, "left_semi"),
                join_keys,
                "left_anti",
            )
            return new_rows.withColumnRenamed("first_written_in", "added_in")
        return df.filter(isnotnull("added_in"))

    def _with_id(self, df: DataFrame, table: str) -> DataFrame:
        return join_skewed(df, self._names.of(table), NATURAL_KEYS[table], "left")

    def _not_stored(self, df: DataFrame, table: str) -> DataFrame:
        existing_rows = self.stored[table].join(
            self._names.of("contacts"), "contact_id", "left_semi"
        )
        return df.join(existing_rows, list(TABLES[table].unique_keys[0]), "left_anti")

    def _new_names(self, table: str) -> DataFrame:
        new_rows = self.ids(table).filter(isnotnull("added_in"))
        return new_rows.withColumnRenamed(NATURAL_KEYS[table][-1], "name")

    def _states(self) -> DataFrame:
        if self.only_inserts("states"):
            return self._new_names("states").withColumn("code", col("name"))
        renames = deduplicate_writes(
            self.changes["states"].filter(isnotnull("name")), ["state"]
        )
        return (
            self.ids("states")
            .join(renames.drop("added_in"), "state", "left")
            .filter(isnotnull("added_in") | isnotnull("written_in"))
            .join(self.stored["states"].drop("name"), "state_id", "left")
            .withColumns(
                {column: coalesce(column, "state") for column in ("code", "name")}
            )
        )

    def _cities(self) -> DataFrame:
        return self._with_id(self._new_names("cities"), "states")

    def _contacts(self) -> DataFrame:
        writes = self.changes["contacts"].withColumnRenamed(
            "written_at", "first_written_at"
        )
        if "updated_at" not in writes.columns:
            writes = writes.withColumn("updated_at", col("first_written_at"))
        latest = deduplicate_writes(
            writes, ["email"], insert_only=["first_written_at"]
        ).drop("added_in")
        with_ids = latest.join(
            self._names.of("contacts", "added_in", "created_at"), "email", "left"
        )
        with_created_at = with_ids.withColumn(
            "created_at", coalesce("created_at", "first_written_at")
        )
        return self._with_id(self._with_id(with_created_at, "companies"), "departments")

    def _of_contacts(self, table: str, *extra_keys: str) -> DataFrame:
        latest = deduplicate_writes(self.changes[table], ["email", *extra_keys])
        with_ids = latest.join(self._names.of("contacts"), "email", "left")
        return with_ids.withColumnRenamed("added_in", "first_written_in")

    def _addresses(self) -> DataFrame:
        return self._with_id(self._of_contacts("addresses"), "cities")

    def _phones(self) -> DataFrame:
        return self._of_contacts("phones", "kind")

    def _memberships(self) -> DataFrame:
        contacts = self.ids("contacts").withColumn("email_key", fold_case("email"))
        exists_at_step = isnull("added_in") | (col("added_in") <= col("step"))
        writes = self._with_id(self.changes["memberships"], "departments")
        matched = join_skewed(writes, contacts, ["email_key"]).filter(exists_at_step)
        memberships = matched.groupBy("contact_id", "department_id").agg(
            F.min("step").alias("added_in")
        )
        return self._not_stored(memberships, "memberships")
