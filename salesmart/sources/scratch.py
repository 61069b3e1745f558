"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Everything lies in one subfolder per Spark application, which is removed when the application
ends. Results that must outlive it have to be written elsewhere.
"""

from __future__ import annotations

import tempfile
import threading
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.files import HadoopPath, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique path that all executors can access for the lifetime of the application."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    app_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if app_key not in _application_folders:
            folder = ManagedFolder(HadoopPath(spark, checkpoint_dir), "salesmart")
            folder.remove_at_exit()
            _application_folders[app_key] = folder
    return ManagedFolder(HadoopPath(spark, _application_folders[app_key].path), prefix)


def materialize(df: DataFrame, within: ManagedFolder | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, on which broadcast decisions depend. The data lasts as long as
    the scratch folder ``within`` if given, otherwise until the application ends.
    """
    folder = (
        ManagedFolder(within, "table")
        if within
        else allocate_scratch_folder(df.sparkSession, "table")
    )
    return folder.store(df)


class IterationCheckpointer:
    """Checkpoints an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._newest: ManagedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, which can no longer be read."""
        folder = allocate_scratch_folder(df.sparkSession, "generation")
        checkpointed_df = folder.store(df)
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return checkpointed_df
