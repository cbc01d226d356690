"""Backfills and incremental loads for the cumulative player snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball import jobs
from annals.basketball.model import (
    FIRST_SEASON,
    HISTORY_ONLY_SPEC,
    LAST_SEASON,
    PLAYER_SPEC,
    TIERED_SPEC,
)
from annals.functions.text import whole_number
from annals.operators import cumulative
from annals.operators.histories import explode_history, snapshot_at
from annals.plans import flows
from annals.plans.intake import validate_facts
from annals.plans.snapshots import add_snapshots, import_snapshots, rebuild_snapshots
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import (
    NEW_SEASON,
    clean_seasons,
    read,
    project_history_columns,
    table_path,
)


def cumulative_backfill(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Builds and stores every yearly snapshot from the raw season rows."""
    warehouse = Warehouse.temporary(spark)
    jobs.backfill(
        spark,
        table_path(data_dir, "player_seasons"),
        warehouse.folder,
        first_season,
        last_season,
    )
    return project_history_columns(
        warehouse.snapshots.read(), "history_seasons", "first_pts", "latest_pts"
    )


def cumulate_history(
    spark: SparkSession, data_dir: str, season: int = 2000
) -> DataFrame:
    """Loads a season into a history-only table and returns the new snapshot's exploded history."""
    warehouse = Warehouse.temporary(spark)
    raw_seasons = read(spark, data_dir, "player_seasons")
    with validate_facts(
        warehouse, raw_seasons, HISTORY_ONLY_SPEC, FIRST_SEASON, season
    ) as validated:
        facts = validated.rows.withColumn(
            "draft_number", whole_number(F.col("draft_number"))
        )
        add_snapshots(warehouse, facts, HISTORY_ONLY_SPEC, FIRST_SEASON, season - 1)
        table = add_snapshots(warehouse, facts, HISTORY_ONLY_SPEC, season, season)
    passthrough_cols = (*HISTORY_ONLY_SPEC.attributes, "current_season")
    return explode_history(table.read([season]), HISTORY_ONLY_SPEC, *passthrough_cols)


def cumulate_tiered(
    spark: SparkSession, data_dir: str, season: int = 1998
) -> DataFrame:
    """Loads a season into a table that also tracks scoring class and years since last played."""
    warehouse = Warehouse.temporary(spark)
    raw_seasons = read(spark, data_dir, "player_seasons")
    with validate_facts(
        warehouse, raw_seasons, TIERED_SPEC, FIRST_SEASON, season
    ) as validated:
        rebuild_snapshots(
            warehouse, validated.rows, TIERED_SPEC, FIRST_SEASON, season - 1
        )
        table = add_snapshots(warehouse, validated.rows, TIERED_SPEC, season, season)
    return project_history_columns(
        table.read([season]), "history_seasons", "latest_pts"
    )


def cumulate_full(
    spark: SparkSession, data_dir: str, season: int = NEW_SEASON
) -> DataFrame:
    """Runs the yearly load, writing the next snapshot from the previous one and the new season."""
    warehouse = _warehouse_with_snapshot(spark, data_dir, season - 1)
    jobs.load_season(
        spark, table_path(data_dir, "new_seasons"), warehouse.folder, season
    )
    snapshot = warehouse.snapshots.read([season])
    return project_history_columns(
        snapshot, "history_length", "first_pts", "latest_pts"
    )


def cumulate_catch_up(
    spark: SparkSession, data_dir: str, last_season: int = 2025
) -> DataFrame:
    """Loads snapshots through ``last_season``, including seasons with no source data."""
    warehouse = _warehouse_with_snapshot(spark, data_dir, LAST_SEASON)
    jobs.catch_up(
        spark,
        table_path(data_dir, "new_seasons"),
        warehouse.folder,
        NEW_SEASON,
        last_season,
    )
    return project_history_columns(
        warehouse.snapshots.read(range(NEW_SEASON, last_season + 1)), "history_length"
    )


def seasons_to_performance(
    spark: SparkSession, data_dir: str, last_season: int = 1998
) -> DataFrame:
    """Builds snapshots from raw seasons and compares each player's latest and first scoring."""
    warehouse = Warehouse.temporary(spark)
    source_path = table_path(data_dir, "player_seasons")
    jobs.seasons_to_performance(
        spark, source_path, warehouse.folder, FIRST_SEASON, last_season
    )
    return warehouse.table(flows.PERFORMANCE).read()


def first_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the first and last seasons available for a backfill."""
    return cumulative.period_range(read(spark, data_dir, "player_seasons"), PLAYER_SPEC)


def align_periods(
    spark: SparkSession, data_dir: str, season: int = NEW_SEASON
) -> DataFrame:
    """Previews a load as a full outer join of the raw season rows and the previous snapshot."""
    snapshots = project_history_columns(
        read(spark, data_dir, "players"), "history_length"
    )
    return cumulative.align_raw_facts(
        snapshots, read(spark, data_dir, "new_seasons"), PLAYER_SPEC, season
    )


def carry_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previews each player's attributes after the yearly load."""
    return _read_aligned_periods(spark, data_dir).select(
        *cumulative.coalesce_attributes(PLAYER_SPEC)
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previews each player's history after the yearly load, with one row per array element."""
    history = cumulative.append_history(PLAYER_SPEC).alias(PLAYER_SPEC.history_col)
    return explode_history(
        _read_aligned_periods(spark, data_dir).select("player_name", history),
        PLAYER_SPEC,
    )


def classify_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previews each player's scoring class after the yearly load."""
    scoring_class = cumulative.derive_tier(PLAYER_SPEC).alias("scoring_class")
    return _read_aligned_periods(spark, data_dir).select("player_name", scoring_class)


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previews each player's years since last played after the yearly load."""
    idle_years = cumulative.idle_periods(PLAYER_SPEC).alias(PLAYER_SPEC.idle_col)
    return _read_aligned_periods(spark, data_dir).select("player_name", idle_years)


def advance_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previews the keys that the yearly load will write, including players with no new rows."""
    season = cumulative.advance_period(PLAYER_SPEC).alias(PLAYER_SPEC.snapshot_col)
    return _read_aligned_periods(spark, data_dir).select("player_name", season)


def active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previews which players the yearly load will mark as active."""
    is_active = cumulative.active_flag(PLAYER_SPEC).alias(PLAYER_SPEC.active_col)
    return _read_aligned_periods(spark, data_dir).select("player_name", is_active)


def _read_aligned_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = clean_seasons(read(spark, data_dir, "new_seasons"), NEW_SEASON, NEW_SEASON)
    aligned = cumulative.align_periods(
        read(spark, data_dir, "players"), facts, PLAYER_SPEC, NEW_SEASON
    )
    player_name, *_ = cumulative.coalesce_attributes(PLAYER_SPEC)
    return aligned.select(player_name, "*")


def _warehouse_with_snapshot(
    spark: SparkSession, data_dir: str, season: int
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    snapshot = snapshot_at(read(spark, data_dir, "players"), PLAYER_SPEC, season)
    import_snapshots(warehouse, snapshot, PLAYER_SPEC)
    return warehouse
