"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans, so they can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Returns the active session or creates one. Results never depend on these settings."""
    builder = SparkSession.builder.appName("annals")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Overrides session settings within a ``with`` block and restores them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disables file packing, so no task reads more rows than a single task wrote."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return overriding(spark, {"spark.sql.files.openCostInBytes": max_partition_bytes})
