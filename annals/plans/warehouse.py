"""A warehouse directory containing the tables for one subject area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.sources.folders import Directory
from annals.sources.scratch import create_shared_directory
from annals.sources.tables import TableSpec, Table

LOAD = "load"
PROGRESS = "progress"


class Warehouse:
    """Access to the fact table, its derived snapshots and dimension, and quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, create_shared_directory(spark, "warehouse").path)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def table_names(self, subdir: str = "") -> list[str]:
        """List table names recursively, including quarantine and report tables."""
        names = []
        for entry in Directory(self.spark, self.path(subdir)).subfolders():
            name = f"{subdir}/{entry}".lstrip("/")
            if self.table(name).exists():
                names.append(name)
            elif name != PROGRESS:
                names += self.table_names(name)
        return names

    @property
    def facts(self) -> Table:
        return self.table("facts")

    @property
    def snapshots(self) -> Table:
        return self.table("snapshots")

    @property
    def dimension(self) -> Table:
        return self.table("dimension")

    def quarantined(self, source: str) -> Table:
        """Return a source's quarantine table, where each row has a ``reason`` and a ``load``."""
        return self.table(f"quarantine/{source}")

    def quarantine(self, source: str, load_id: str, df: DataFrame) -> DataFrame:
        """Quarantine rows and return them as stored. Rerunning a load overwrites its partition."""
        return self.quarantine_loads(
            source, [load_id], df.withColumn(LOAD, F.lit(load_id))
        )

    def add_to_quarantine(self, source: str, load_id: str, df: DataFrame) -> DataFrame:
        """Quarantine rows, merging and deduplicating them with the load's existing rows, if any."""
        table = self.quarantined(source)
        if load_id in table.partitions():
            df = df.unionByName(table.read([load_id]).drop(LOAD)).distinct()
        return self.quarantine(source, load_id, df)

    def quarantine_loads(
        self, source: str, load_ids: Sequence[str], df: DataFrame
    ) -> DataFrame:
        """Quarantine rows from several loads at once, partitioned by their ``load`` column."""
        table = self.quarantined(source).create(TableSpec(df.schema, LOAD))
        return table.replace(df, load_ids).read(load_ids)
