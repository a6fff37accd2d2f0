"""Recover the directory by replaying subsequent events on top of an older snapshot."""

from pyspark.sql import DataFrame

from contactloom.jobs.publishing import publish_merge, write_deletes
from contactloom.operators.concurrency import run_concurrently
from contactloom.operators.scratch import scratch_scope
from contactloom.plans.deletions import build_deletion_patches
from contactloom.plans.loads import file_verdicts, prepare_file_load, prepare_load
from contactloom.plans.merge import Merge
from contactloom.plans.replay import plan_replay
from contactloom.plans.requests import filter_rejected
from contactloom.sources.csv_files import scan_uploads
from contactloom.sources.snapshots import Snapshot


def replay_history(
    snapshot: Snapshot,
    staged_df: DataFrame,
    uploads_df: DataFrame,
    requests_df: DataFrame,
    deletions_df: DataFrame,
) -> Snapshot:
    """Apply batches, uploaded files, write requests and deletions together in time order.

    The result is published as a single version. Rejected inputs and their reasons are recorded in
    ``load_report``, ``file_verdicts``, ``rejected_requests`` and ``refused_deletions``.
    """
    with scratch_scope(snapshot.spark):
        scan = scan_uploads(uploads_df)
        loads = run_concurrently(
            snapshot.spark,
            {
                "batches": lambda: prepare_load(staged_df),
                "files": lambda: prepare_file_load(scan),
            },
        )
        replay = plan_replay(
            snapshot.directory, *loads.values(), requests_df, deletions_df
        )
        draft = write_deletes(
            snapshot, build_deletion_patches(snapshot.directory, replay.gone)
        )
        reports = {
            "load_report": loads["batches"].batches,
            "refused_deletions": replay.refused_deletions,
        }
        logs = {
            "file_verdicts": file_verdicts(scan.files, loads["files"]),
            "rejected_requests": filter_rejected(replay.decided),
        }
        return publish_merge(
            draft, Merge(draft.directory, replay.changes), reports, logs
        )
