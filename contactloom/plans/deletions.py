"""Delete rows and apply each foreign key's ON DELETE action.

A deletion request is a non-null value in the column named after a table's ID column. The result is
one patch per table, containing the rows that are deleted or have a foreign key set to null. All
reports are derived from these patches.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from contactloom.model import TABLES, Directory, get_child_references
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.constraints import OnDelete, Table, find_dangling_references
from contactloom.operators.scratch import materialize
from contactloom.operators.upsert import DELETED

# States and departments come last, so earlier deletions can remove the rows that block them.
DELETION_ORDER = ("contacts", "companies", "cities", "states", "departments")

_COUNT_COLUMNS = ("before", "deleted", "cleared", "refused")


def get_ids_to_delete(deletions: DataFrame, table: str) -> DataFrame:
    """Return a table's distinct IDs requested for deletion, whether or not they exist."""
    id_col = TABLES[table].id_column
    return deletions.select(id_col).filter(isnotnull(id_col)).distinct()


def build_deletion_patches(
    stored: Directory, deleted_ids: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build patches that delete each table's ``deleted_ids``, applying CASCADE and SET NULL.

    Each ID has a deletion timestamp ``at``. When a contact's foreign keys are set to null, its
    ``updated_at`` becomes the latest of the corresponding timestamps.
    """
    patches = {}
    for table in TABLES.values():
        actions = {r.parent.name: r.on_delete for r in table.references} | {
            table.name: None
        }
        actions = {
            n: action
            for n, action in actions.items()
            if n in deleted_ids and action is not OnDelete.RESTRICT
        }
        df = stored[table.name].withColumns(
            {DELETED: lit(False), "cleared_at": lit(None).cast("timestamp")}
        )
        for name, action in actions.items():
            id_col = TABLES[name].id_column
            updates = {DELETED: col(DELETED) | isnotnull("at")}
            if action is OnDelete.SET_NULL:
                foreign_key = when(isnull("at"), col(id_col))
                updates = {
                    id_col: foreign_key,
                    "cleared_at": greatest("cleared_at", "at"),
                }
            df = (
                join_skewed(df, deleted_ids[name], [id_col], "left")
                .withColumns(updates)
                .drop("at")
            )
        if actions:
            df = df.filter(col(DELETED) | isnotnull("cleared_at"))
            patches[table.name] = _to_patch_rows(
                table, df.withColumn("updated_at", df.cleared_at)
            )
    return patches


def _to_patch_rows(table: Table, df: DataFrame) -> DataFrame:
    """Select the patch columns, setting the non-key columns of deleted rows to null."""
    value_cols = (name for name in table.columns if name not in table.unique_keys[0])
    masked_df = df.withColumns(
        {name: when(~col(DELETED), col(name)) for name in value_cols}
    )
    return masked_df.select(*table.columns, DELETED)


class Deletion:
    """A plan to delete the requested rows from the ``targets`` tables at the timestamp ``at``.

    ``patches`` is the result of :func:`build_deletion_patches`. For each table referenced with
    RESTRICT, ``verdicts`` holds the ``outcome`` and ``blocking_rows`` of every requested ID.
    """

    def __init__(
        self,
        stored: Directory,
        deletions: DataFrame,
        at: datetime,
        targets: Collection[str] = DELETION_ORDER,
    ):
        self.stored = stored
        self.verdicts: dict[str, DataFrame] = {}
        self._gone: dict[str, DataFrame] = {}
        id_cols = [TABLES[table].id_column for table in targets]
        requests_df = materialize(
            deletions.unpivot([], id_cols, "of", "id").dropna().distinct(), "ids"
        )
        for table in sorted(targets, key=DELETION_ORDER.index):
            id_col = TABLES[table].id_column
            ids_df = requests_df.filter(col("of") == id_col).select(
                col("id").alias(id_col)
            )
            if restricting_tables := [
                c
                for c, r in get_child_references(table)
                if r.on_delete is OnDelete.RESTRICT
            ]:
                self.verdicts[table] = self._decide(table, ids_df, restricting_tables)
                ids_df = (
                    self.verdicts[table]
                    .filter("outcome = 'deleted'")
                    .select(*ids_df.columns)
                )
            self._gone[table] = ids_df.withColumn("at", lit(at))
        self.patches = build_deletion_patches(stored, self._gone)

    def summary(self, written_patches: Mapping[str, DataFrame]) -> DataFrame:
        """Return each table's row counts: before, after, deleted, cleared and refused.

        ``written_patches`` holds the patches as already written, to avoid recomputing the joins.
        """

        def count_rows(table: str) -> DataFrame:
            event_dfs = [self.stored[table].select(lit("before"))]
            if table in self.patches:
                change_type = when(col(DELETED), "deleted").otherwise("cleared")
                event_dfs += [written_patches[table].select(change_type)]
            if table in self.verdicts:
                event_dfs += [
                    self.verdicts[table].filter("outcome = 'refused'").select("outcome")
                ]
            return union_by_name(df.toDF("event") for df in event_dfs).agg(
                lit(table).alias("table_name"),
                *(
                    count_if(col("event") == event).alias(f"rows_{event}")
                    for event in _COUNT_COLUMNS
                ),
            )

        rows_after = col("rows_before") - col("rows_deleted")
        return union_by_name(map(count_rows, TABLES)).withColumn(
            "rows_after", rows_after
        )

    def outcomes(self) -> DataFrame:
        """Union all ``verdicts`` into one DataFrame, keyed by ``table_name`` and ``row_id``."""
        return union_by_name(
            outcomes_df.select(
                lit(table).alias("table_name"),
                col(TABLES[table].id_column).alias("row_id"),
                "outcome",
                "blocking_rows",
            )
            for table, outcomes_df in self.verdicts.items()
        )

    def _remaining(self, table: Table) -> DataFrame:
        df = self.stored[table.name]
        cascade_parents = (
            r.parent.name for r in table.references if r.on_delete is OnDelete.CASCADE
        )
        for name in self._gone.keys() & {table.name, *cascade_parents}:
            df = df.join(self._gone[name], TABLES[name].id_column, "left_anti")
        return df

    def _decide(
        self, table: str, ids_df: DataFrame, restricting_tables: list[Table]
    ) -> DataFrame:
        id_col = TABLES[table].id_column
        references_df = union_by_name(
            self._remaining(child).select(id_col) for child in restricting_tables
        )
        blocking_df = references_df.groupBy(id_col).agg(
            count("*").alias("blocking_rows")
        )
        stored_df = self.stored[table].select(id_col, lit(True).alias("is_stored"))
        outcome = (
            when(isnull("is_stored"), "not_found")
            .when(col("blocking_rows") > 0, "refused")
            .otherwise("deleted")
        )
        joined_df = (
            ids_df.join(stored_df, id_col, "left")
            .join(blocking_df, id_col, "left")
            .fillna(0)
        )
        return materialize(
            joined_df.select(id_col, outcome.alias("outcome"), "blocking_rows"),
            "verdicts",
        )


def get_deleted_contact_rows(patches: Mapping[str, DataFrame]) -> DataFrame:
    """List deleted contacts and their child rows as ``table_name``, ``contact_id`` and ``item``."""
    item_by_table = {
        "contacts": lit(""),
        "addresses": lit(""),
        "phones": col("kind"),
        "memberships": col("department_id").cast("string"),
    }
    return union_by_name(
        patches[table]
        .filter(DELETED)
        .select(lit(table).alias("table_name"), "contact_id", item.alias("item"))
        for table, item in item_by_table.items()
    )


def find_references_at_risk(directory: Directory, deletions: DataFrame) -> DataFrame:
    """Find references left dangling if the requested rows are deleted without ON DELETE actions."""
    remaining_tables = {
        name: directory[name].join(
            get_ids_to_delete(deletions, name), TABLES[name].id_column, "left_anti"
        )
        for name in DELETION_ORDER
    }
    return find_dangling_references(
        directory.replacing(remaining_tables).read, list(TABLES.values())
    )
