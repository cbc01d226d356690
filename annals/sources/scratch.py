"""Materializes intermediate results in the cluster's shared checkpoint directory.

Results written there survive executor loss. Reading them back truncates lineage and gives
downstream plans exact size statistics and column pruning.
"""

from __future__ import annotations

import atexit
import tempfile

from pyspark.sql import DataFrame, SparkSession

from annals.sources.folders import Directory, ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Returns the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="annals-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def create_shared_directory(spark: SparkSession, label: str) -> ManagedDirectory:
    """Returns a new managed directory accessible to all executors."""
    return ManagedDirectory(Directory(spark, shared_root(spark)), f"{label}-")


def materialize(df: DataFrame) -> DataFrame:
    """Materializes ``df`` to Parquet, retaining the files so it can be returned to a caller."""
    return _write_and_reload(df, create_shared_directory(df.sparkSession, "result"))


class ScratchSpace:
    """A context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = create_shared_directory(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materializes ``df`` to Parquet. The result is readable until the ``with`` block exits."""
        return _write_and_reload(df, ManagedDirectory(self._folder, "step-"))


def _write_and_reload(df: DataFrame, directory: Directory) -> DataFrame:
    df.write.parquet(directory.path)
    return directory.spark.read.schema(df.schema).parquet(directory.path)
