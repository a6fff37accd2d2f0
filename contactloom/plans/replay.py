"""Replay batch loads, files, requests and deletions as a single ordered event history.

Events are not applied one at a time. Only rows stored at the start can be deleted, so a natural key
has at most two lifetimes: the stored row until its deletion step (``gone``), and a new row from the
first write after that. Deletion steps are computed with a few joins, in dependency order:

1. Contacts, companies and cities are deleted at their first deletion request.
2. That determines which requests find their contact, and when memberships begin and end.
3. A state or department is deleted at the first deletion request at which no city or membership
   references it.
4. That determines which requests find their state.

The history then reduces to one delete, followed by one merge of the surviving writes.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from contactloom.functions.text import fold_case
from contactloom.model import TABLES, Directory
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.ordering import add_running_totals
from contactloom.operators.scratch import materialize
from contactloom.plans import requests
from contactloom.plans.loads import Load
from contactloom.plans.merge import Changes
from contactloom.plans.views import NATURAL_KEYS, get_id_mapping

# Events with the same timestamp are applied in this order, and then by sequence number.
_BATCH, _FILE, _REQUEST, _DELETION = range(4)

# Parent of each child table. Deleting a parent row cascades to earlier writes to the child.
_PARENT_TABLES = {
    "addresses": "contacts",
    "phones": "contacts",
    "memberships": "departments",
}


@dataclass(frozen=True)
class Replay:
    """The net effect of an event history.

    ``gone`` holds each table's deleted ids with their deletion time ``at``. ``changes`` holds the
    writes to merge after those deletes. ``decided`` holds every write request with its status.
    """

    gone: Mapping[str, DataFrame]
    changes: Changes
    decided: DataFrame
    refused_deletions: DataFrame


def plan_replay(
    stored: Directory,
    batches: Load,
    files: Load,
    request_log: DataFrame,
    deletions: DataFrame,
) -> Replay:
    """Evaluate each event once, against the state of the tables at the time of the event."""
    delete_requests = deletions.withColumn(
        "step", _build_step("asked_at", _DELETION, "deletion_id")
    )
    deleted = {
        table: _get_earliest_deletions(stored, table, delete_requests)
        for table in ("contacts", "companies", "cities")
    }
    load_changes = [
        load.changes(step=_build_step("written_at", kind, "batch_no"))
        for kind, load in ((_BATCH, batches), (_FILE, files))
    ]

    def get_surviving_writes(table: str, evaluated: DataFrame) -> DataFrame:
        writes = _union_writes(
            table, *load_changes, requests.build_request_changes(evaluated)
        )
        parent_table = _PARENT_TABLES.get(table, table)
        return (
            _with_deletion_step(writes, parent_table, deleted)
            .filter(isnull("gone"))
            .drop("gone")
        )

    def compute_lifetimes(table: str, evaluated: DataFrame) -> DataFrame:
        id_column = TABLES[table].id_column
        stored_keys = _get_stored_rows(stored, table).join(
            deleted[table].select(id_column, "gone"), id_column, "left"
        )
        return requests.compute_key_lifetimes(
            stored_keys, get_surviving_writes(table, evaluated), NATURAL_KEYS[table]
        )

    validated = requests.prevalidate_requests(request_log)
    validated = validated.withColumn(
        "step", _build_step("received_at", _REQUEST, "seq")
    )
    contact_lifetimes = materialize(compute_lifetimes("contacts", validated), "lives")
    contact_checked = materialize(
        requests.require_contact(validated, contact_lifetimes), "requests"
    )

    references_by_table = {
        "states": _get_row_lifetimes(
            compute_lifetimes("cities", contact_checked), "state"
        ).join(broadcast(_get_stored_rows(stored, "states")), "state"),
        "departments": _memberships(
            stored, contact_lifetimes, _union_writes("memberships", *load_changes)
        ),
    }
    rejected_deletions = []
    for table, references in references_by_table.items():
        blocking_counts = _count_blocking_rows(
            TABLES[table].id_column, delete_requests, references
        )
        deleted[table] = _get_earliest_deletions(
            stored, table, blocking_counts.filter("blocking_rows = 0")
        )
        rejected_deletions.append(
            _get_rejected_deletions(table, blocking_counts, deleted[table])
        )

    evaluated = materialize(
        requests.require_state(
            contact_checked, compute_lifetimes("states", contact_checked)
        ),
        "requests",
    )
    changes = {table: get_surviving_writes(table, evaluated) for table in TABLES}
    changes["contacts"] = _nullify_deleted_employers(changes["contacts"], deleted)
    changes["addresses"] = _nullify_deleted_references(
        changes["addresses"], "cities", deleted
    ).drop("gone")
    deletion_times = {
        table: df.select(TABLES[table].id_column, "gone.at")
        for table, df in deleted.items()
    }
    return Replay(
        deletion_times,
        changes,
        requests.with_status(evaluated),
        union_by_name(rejected_deletions),
    )


def _build_step(time_column: str, kind: int, seq_column: str) -> Column:
    return struct(
        col(time_column).alias("at"),
        lit(kind).alias("kind"),
        col(seq_column).alias("no"),
    )


def _union_writes(table: str, *sources: Changes) -> DataFrame:
    return union_by_name(changes[table] for changes in sources if table in changes)


def _get_stored_rows(stored: Directory, table: str) -> DataFrame:
    df = get_id_mapping(stored, table)
    return df.withColumn("state", upper("state")) if "state" in df.columns else df


def _get_earliest_deletions(
    stored: Directory, table: str, delete_requests: DataFrame
) -> DataFrame:
    """Return the id, natural key and earliest deletion step (``gone``) of each row to delete."""
    id_column = TABLES[table].id_column
    earliest = delete_requests.groupBy(id_column).agg(F.min("step").alias("gone"))
    return materialize(
        _get_stored_rows(stored, table).join(earliest, id_column), "gone"
    )


def _with_deletion_step(
    writes: DataFrame, table: str, deleted: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``gone``: the deletion step of the referenced ``table`` row, if later than the write."""
    keys = NATURAL_KEYS[table]
    joined = join_skewed(writes, deleted[table].select(*keys, "gone"), keys, "left")
    return joined.withColumn("gone", when(col("gone") > col("step"), col("gone")))


def _nullify_deleted_references(
    writes: DataFrame, table: str, deleted: Mapping[str, DataFrame]
) -> DataFrame:
    nullified_keys = {
        key: when(isnull("gone"), col(key)) for key in NATURAL_KEYS[table]
    }
    return _with_deletion_step(writes, table, deleted).withColumns(nullified_keys)


def _nullify_deleted_employers(
    writes: DataFrame, deleted: Mapping[str, DataFrame]
) -> DataFrame:
    writes = writes.withColumn("updated_at", col("written_at"))
    for table in ("companies", "departments"):
        nullified = _nullify_deleted_references(writes, table, deleted)
        writes = nullified.withColumn(
            "updated_at", greatest("updated_at", "gone.at")
        ).drop("gone")
    return writes


def _get_row_lifetimes(key_lifetimes: DataFrame, key: str) -> DataFrame:
    """Return a ``born`` to ``gone`` interval for each stored or new row. Null means unbounded."""
    is_key_available = ~col("is_stored") | isnotnull("gone")
    new_rows = key_lifetimes.filter(is_key_available & isnotnull("born")).select(
        key, "born"
    )
    return union_by_name(
        [key_lifetimes.filter("is_stored").select(key, "gone"), new_rows]
    )


def _memberships(
    stored: Directory, contact_lifetimes: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return the lifetime of each membership in a stored department, assuming it is not deleted."""
    contacts = _get_row_lifetimes(contact_lifetimes, "email").withColumn(
        "email_key", fold_case("email")
    )
    step = col("step")
    is_outside_lifetime = coalesce(
        (step < col("born")) | (step > col("gone")), lit(False)
    )
    resolved_writes = writes.join(get_id_mapping(stored, "departments"), "department")
    added = join_skewed(resolved_writes, contacts, ["email_key"]).filter(
        ~is_outside_lifetime
    )
    initial = (
        stored["memberships"]
        .join(get_id_mapping(stored, "contacts"), "contact_id")
        .join(contact_lifetimes.select("email", "gone"), "email")
    )
    created_step = when(~bool_or(isnull("step")), F.min("step")).alias("born")
    return (
        union_by_name([initial, added])
        .groupBy("department_id", "email", "gone")
        .agg(created_step)
    )


def _count_blocking_rows(
    id_column: str, delete_requests: DataFrame, references: DataFrame
) -> DataFrame:
    """Count the ``blocking_rows`` that reference each deletion request's target at its step."""

    def build_event(step_column: str, delta: int) -> Column:
        return struct(col(step_column).alias("step"), lit(delta).alias("change"))

    delete_requests = delete_requests.filter(isnotnull(id_column)).select(
        id_column, "step", lit(0).alias("change")
    )
    removal_event = when(isnotnull("gone"), build_event("gone", -1))
    events = array_compact(array(build_event("born", 1), removal_event))
    target_references = join_skewed(
        references,
        delete_requests.select(id_column).distinct(),
        [id_column],
        "left_semi",
    )
    events_by_step = target_references.select(id_column, inline(events)).groupBy(
        id_column, "step"
    )
    timeline = union_by_name(
        [delete_requests, events_by_step.agg(F.sum("change").alias("change"))]
    )
    running_counts = add_running_totals(
        timeline, ["step", "change"], {"blocking_rows": "change"}, [id_column]
    )
    return materialize(running_counts.filter("change = 0").drop("change"), "wishes")


def _get_rejected_deletions(
    table: str, blocking_counts: DataFrame, deleted_rows: DataFrame
) -> DataFrame:
    id_column = TABLES[table].id_column
    blocked = join_skewed(
        blocking_counts.filter("blocking_rows > 0"), deleted_rows, [id_column], "left"
    )
    return blocked.filter(isnull("gone") | (col("step") < col("gone"))).select(
        lit(table).alias("table_name"),
        col(id_column).alias("row_id"),
        lit("refused").alias("outcome"),
        "blocking_rows",
        col("step.no").alias("deletion_id"),
    )
