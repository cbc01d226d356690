"""Scheduled jobs for the player warehouse, parameterised by paths and seasons.

``target`` is the warehouse path. ``source`` is the path to either a warehouse table or Parquet
files, which are read with their declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annals.basketball.model import (
    DIMENSION_SPEC,
    DIMENSION_SCHEMA,
    LINK_SCHEMA,
    PLAYER_SPEC,
    SEASON_SCHEMA,
    SNAPSHOT_SCHEMA,
    STATE_SCHEMA,
)
from annals.basketball.names import expand_player_aliases
from annals.plans import dimension, facts, flows, snapshots
from annals.plans.erasure import erase_entities
from annals.plans.intake import IngestionReport
from annals.plans.warehouse import Warehouse
from annals.sources.delimited import read_text_lines
from annals.sources.tables import Table


@dataclass(frozen=True)
class StalePaths:
    """Directories of superseded data from earlier runs. The operator must delete them."""

    folders_to_delete: list[str]


def load_files(spark: SparkSession, files: str, target: str) -> None:
    """Ingest new season CSV files into the delivered_facts table."""
    warehouse = Warehouse(spark, target)
    lines_df = read_text_lines(spark, files)
    facts.load_lines(
        warehouse, lines_df, ["file_name"], "raw_line", SEASON_SCHEMA, PLAYER_SPEC
    )


def backfill(
    spark: SparkSession, source: str, target: str, first: int, last: int
) -> IngestionReport:
    """Rebuild all snapshots from season records."""
    seasons_df = _read_seasons(spark, source)
    return flows.backfill_snapshots(
        Warehouse(spark, target), seasons_df, PLAYER_SPEC, first, last
    )


def catch_up(
    spark: SparkSession, source: str, target: str, first: int, last: int
) -> IngestionReport:
    """Build missing snapshots after interrupted or missed runs."""
    seasons_df = _read_seasons(spark, source)
    return flows.catch_up_snapshots(
        Warehouse(spark, target), seasons_df, PLAYER_SPEC, first, last
    )


def load_season(
    spark: SparkSession, source: str, target: str, season: int
) -> IngestionReport:
    """Create or overwrite the snapshot for one season."""
    return flows.load_period(
        Warehouse(spark, target), _read_seasons(spark, source), PLAYER_SPEC, season
    )


def close_season(
    spark: SparkSession, source: str, target: str, season: int
) -> IngestionReport:
    """Load a season's snapshot and incrementally update the dimension from it."""
    seasons_df = _read_seasons(spark, source)
    return flows.close_period(
        Warehouse(spark, target), seasons_df, PLAYER_SPEC, DIMENSION_SPEC, season
    )


def seasons_to_dimension(
    spark: SparkSession, source: str, target: str, first: int, last: int
) -> IngestionReport:
    """Build the full warehouse from season records: snapshots, player list and dimension."""
    warehouse = Warehouse(spark, target)
    seasons_df = _read_seasons(spark, source)
    return flows.facts_to_dimension(
        warehouse, seasons_df, PLAYER_SPEC, DIMENSION_SPEC, first, last
    )


def seasons_to_performance(
    spark: SparkSession, source: str, target: str, first: int, last: int
) -> IngestionReport:
    """Build the snapshots and a report comparing latest-season with first-season scoring."""
    seasons_df = _read_seasons(spark, source)
    return flows.facts_to_performance(
        Warehouse(spark, target), seasons_df, PLAYER_SPEC, first, last
    )


def apply_states(
    spark: SparkSession, source: str, target: str, first: int, last: int
) -> IngestionReport:
    """Build missing dimension versions from staged player states."""
    states_df = _read(spark, source, STATE_SCHEMA)
    return flows.catch_up_dimension(
        Warehouse(spark, target), states_df, DIMENSION_SPEC, first, last
    )


def build_dimension(
    spark: SparkSession, target: str, season: int, check_labels: bool = False
) -> None:
    """Fully rebuild a dimension version from the stored snapshots, including archived ones.

    If ``check_labels`` is set, the dimension rejects unknown scoring classes from then on.
    """
    warehouse = Warehouse(spark, target)
    states_df = snapshots.read_snapshots_with_archive(warehouse)
    dimension.build_version(warehouse, states_df, DIMENSION_SPEC, season, check_labels)


def roll_back(spark: SparkSession, target: str, version: int, season: int) -> None:
    """Restore the dimension as of an earlier season from a stored version."""
    dimension.roll_back(Warehouse(spark, target), DIMENSION_SPEC, version, season)


def publish(
    spark: SparkSession, target: str, version: int, name: str | None = None
) -> None:
    """Publish a dimension version for reporting tools, optionally registering a SQL name."""
    warehouse = Warehouse(spark, target)
    dimension_df = dimension.read_version(warehouse, version)
    published_table = dimension.publish_version(
        warehouse, dimension_df, DIMENSION_SPEC, version
    )
    if name:
        published_table.register(name)


def name_tables(spark: SparkSession, target: str, prefix: str) -> None:
    """Register the snapshot and dimension tables under SQL names, such as league.snapshots.

    Missing tables are created empty. Both tables reject unknown scoring classes from then on.
    """
    layouts = {
        "snapshots": snapshots.snapshot_layout(SNAPSHOT_SCHEMA, PLAYER_SPEC),
        "dimension": dimension.dimension_layout(
            DIMENSION_SCHEMA, DIMENSION_SPEC, check_labels=True
        ),
    }
    for name, layout in layouts.items():
        table = Warehouse(spark, target).table(name).create(layout)
        table.require_labels(layout.domains).register(prefix + name)


def repair(spark: SparkSession, target: str, last: int) -> None:
    """Repair the stored snapshots and quarantine the overwritten rows."""
    snapshots.repair_stored_snapshots(Warehouse(spark, target), PLAYER_SPEC, last)


def archive(spark: SparkSession, target: str, last: int, keep: int) -> StalePaths:
    """Move old snapshots to the archive."""
    warehouse = Warehouse(spark, target)
    snapshots.archive_snapshots(warehouse, PLAYER_SPEC, last, keep)
    return StalePaths(warehouse.snapshots.free_space())


def erase(spark: SparkSession, target: str, players: str, links: str) -> StalePaths:
    """Permanently erase the players listed in a Parquet table, including all their aliases."""
    players_df = expand_player_aliases(
        spark.read.parquet(players), _read(spark, links, LINK_SCHEMA)
    )
    return StalePaths(
        erase_entities(Warehouse(spark, target), players_df, PLAYER_SPEC.keys)
    )


def unused_folders(
    spark: SparkSession, target: str, grace_hours: float = 24
) -> StalePaths:
    """List directories that no table has referenced within the grace period."""
    warehouse = Warehouse(spark, target)
    grace_period = timedelta(hours=grace_hours)
    tables = map(warehouse.table, warehouse.table_names())
    return StalePaths(
        [path for table in tables for path in table.unused_folders(grace_period)]
    )


def _read_seasons(spark: SparkSession, source: str) -> DataFrame:
    return _read(spark, source, SEASON_SCHEMA)


def _read(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    table = Table(spark, source)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(source)
