"""Materialize intermediate results in the cluster's shared checkpoint folder.

Results that are read more than once are written as Parquet. Unlike caching, this survives executor
loss, allows column pruning on every read, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from contactloom.sources.filesystem import Location
from contactloom.sources.parquet_files import write_and_reopen

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_folder = get_checkpoint_folder(spark)
    run_key = spark.sparkContext.applicationId, checkpoint_folder
    with _run_folders_lock:
        if run_key not in _run_folders:
            folder = Location(
                spark, f"{checkpoint_folder}/contactloom-{uuid.uuid4().hex}"
            )
            folder.make_temporary_folder()
            _run_folders[run_key] = str(folder)
        return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, valid until the application or the enclosing scope ends."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they do not accumulate in long-running jobs."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, folder).remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return write_and_reopen(df, new_scratch_path(df.sparkSession, label))
