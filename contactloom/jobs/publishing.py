"""The write-audit-publish workflow that every job uses to change the directory.

A job writes only the rows it changes. The manifest records which tables have passed full
validation. Those tables are validated incrementally, by checking the written rows against the
rest. Any other table is validated in full, as are all tables after a large change, where that is
cheaper. Either way, and at any size, a published table satisfies its constraints.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from contactloom.model import TABLES, get_child_references
from contactloom.operators.combine import union_by_name
from contactloom.operators.concurrency import run_concurrently
from contactloom.operators.constraints import VIOLATION_KINDS, ORPHAN, require_valid
from contactloom.plans.merge import Merge
from contactloom.plans.quality import row_counts
from contactloom.sources.filesystem import Location
from contactloom.sources.snapshots import Patch, Snapshot, open_tables

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# A change is large if it exceeds both this row count and this fraction of the existing rows.
_LARGE_CHANGE_ROWS = 10_000
_LARGE_CHANGE_SHARE = 0.05


def publish_merge(
    snapshot: Snapshot,
    merge: Merge,
    reports: Tables | None = None,
    logs: Tables | None = None,
    before_write: Callable[[str], None] | None = None,
    accounts: Callable[[Tables], Tables] | None = None,
) -> Snapshot:
    """Publish a merge into the snapshot's directory, together with its report and log tables.

    ``reports`` are overwritten and ``logs`` are appended. ``accounts`` is a callback that receives
    the changed rows after they are written, and returns additional logs to append.
    """
    planners = {name: partial(merge.changed, name) for name in merge.changes}
    upserts = run_concurrently(snapshot.spark, planners)
    appends = {
        name: upserts.pop(name) for name in merge.changes if merge.only_inserts(name)
    }
    if "memberships" in appends.keys() - get_validated_tables(snapshot):
        # Memberships must be unique. Including a duplicated pair in the patch deduplicates it.
        pair_counts_df = (
            snapshot.table("memberships")
            .groupBy(*TABLES["memberships"].columns)
            .count()
        )
        duplicates_df = pair_counts_df.filter("count > 1").drop("count")
        upserts["memberships"] = union_by_name(
            [appends.pop("memberships"), duplicates_df]
        )
    draft = snapshot.write(
        reports, {**appends, **(logs or {})}, _build_patches(upserts), before_write
    )
    if accounts:
        draft = draft.write(appended=accounts(draft.written), before_write=before_write)
    already_validated = get_validated_tables(snapshot) >= merge.changes.keys()
    written = (
        {name: draft.written[name] for name in merge.changes}
        if already_validated
        else None
    )
    if written and _is_large_change(snapshot, written):
        written = None
    return _validate_and_publish(
        _mark_validated(draft, merge.changes), merge.changes, VIOLATION_KINDS, written
    )


def write_deletes(
    snapshot: Snapshot,
    patches: Tables,
    reports: Tables | None = None,
    logs: Tables | None = None,
) -> Snapshot:
    """Write delete patches, recording id high-water marks so that ids are never reused.

    Returns an unpublished draft, in which tables that could now contain orphaned foreign keys are
    no longer marked as validated.
    """
    parent_tables = [name for name in patches if get_child_references(name)]
    used_ids = {
        **snapshot.directory.used_ids,
        **snapshot.directory.highest_ids(parent_tables),
    }
    validated_tables = sorted(
        get_validated_tables(snapshot) - _with_child_tables(patches)
    )
    draft = snapshot.write(reports, logs, _build_patches(patches))
    return draft.noting(used_ids=used_ids, checked=validated_tables)


def publish_deletes(
    snapshot: Snapshot,
    patches: Tables,
    reports: Tables | None = None,
    logs: Tables | None = None,
) -> Snapshot:
    """Publish delete patches if no foreign key to or from the patched tables is orphaned."""
    draft = write_deletes(snapshot, patches, reports, logs)
    draft = _mark_validated(draft, get_validated_tables(snapshot))
    return _validate_and_publish(draft, sorted(_with_child_tables(patches)), [ORPHAN])


def compact(snapshot: Snapshot) -> Snapshot:
    """Rewrite each multi-part table as a single part, clustered by its lookup key.

    Every additional part slows down reads, so run this periodically between other jobs. After
    compaction, a lookup by email or contact id can skip all but one file.
    """
    fragmented_tables = [
        name for name, parts in snapshot.parts.items() if len(parts) > 1
    ]
    tables = {
        name: _cluster_by_lookup_key(name, snapshot.table(name))
        for name in fragmented_tables
    }
    return snapshot.write(tables).publish()


def copy_tables(snapshot: Snapshot, folder: str) -> Snapshot:
    """Copy the eight tables to a new folder, validated, compacted and with unique memberships."""
    Location(snapshot.spark, folder).require_unused()
    tables = {name: snapshot.table(name) for name in TABLES}
    tables["memberships"] = tables["memberships"].distinct()
    target = open_tables(snapshot.spark, folder, create=True)
    draft = target.write(
        {name: _cluster_by_lookup_key(name, df) for name, df in tables.items()}
    )
    draft = _mark_validated(draft, TABLES).noting(used_ids=snapshot.directory.used_ids)
    return _validate_and_publish(draft, TABLES)


def get_validated_tables(snapshot: Snapshot) -> set[str]:
    """Return the names of the tables whose rows are all known to satisfy every constraint."""
    return set(snapshot.notes.get("checked", ()))


def add_step_columns(published: Snapshot, name: str, *steps: str) -> DataFrame:
    """Left-join ``added_in`` or ``written_in`` from the written rows onto a newly merged table."""
    join_keys = list(TABLES[name].unique_keys[0])
    return published.table(name).join(
        published.written[name].select(*join_keys, *steps), join_keys, "left"
    )


def _is_large_change(snapshot: Snapshot, written: Tables) -> bool:
    existing_count = sum(
        snapshot.notes.get("row_counts", {}).get(name, 0) for name in written
    )
    changed_count = union_by_name(df.select(lit(1)) for df in written.values()).count()
    return changed_count > max(_LARGE_CHANGE_ROWS, existing_count * _LARGE_CHANGE_SHARE)


def _build_patches(tables: Tables) -> dict[str, Patch]:
    return {name: Patch(df, TABLES[name].unique_keys[0]) for name, df in tables.items()}


def _with_child_tables(names: Collection[str]) -> set[str]:
    return {
        *names,
        *(child.name for name in names for child, _ in get_child_references(name)),
    }


def _mark_validated(draft: Snapshot, names: Collection[str]) -> Snapshot:
    return draft.noting(checked=sorted({*get_validated_tables(draft), *names}))


def _cluster_by_lookup_key(name: str, df: DataFrame) -> DataFrame:
    """Range-partition and sort by the lookup key: email for contacts, otherwise the first column."""
    range_keys = (
        ["email"] if name == "contacts" else [df.columns[0], xxhash64(*df.columns)]
    )
    return df.repartitionByRange(*range_keys).sortWithinPartitions(range_keys[0])


def _validate_and_publish(
    draft: Snapshot,
    names: Collection[str],
    violation_kinds: Sequence[str] = VIOLATION_KINDS,
    written: Tables | None = None,
) -> Snapshot:
    """Validate the named tables' constraints, then publish the draft with its ``row_counts``.

    All rows are read back from the draft's files, so validation sees the same data as readers.
    """
    if names:
        read_table = cache(partial(draft.table, by_words=True))
        counts = require_valid(
            read_table, [TABLES[n] for n in names], violation_kinds, written
        )
    else:
        counts = dict(
            row_counts({name: draft.directory[name] for name in TABLES}).collect()
        )
    published = draft.noting(
        row_counts={**draft.notes.get("row_counts", {}), **counts}
    ).publish()
    counts_summary = ", ".join(f"{name}: {count}" for name, count in counts.items())
    log.info(
        "published version %d of %s with %s",
        published.version,
        draft.folder,
        counts_summary,
    )
    return published
