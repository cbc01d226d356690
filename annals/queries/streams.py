"""Streaming jobs that each replay a table and run until all of its rows are processed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from annals.basketball import games
from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
    UPDATE_FEED_SPEC,
)
from annals.plans.lookup import PeriodLookup
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import (
    SCHEMAS,
    STORED_VERSION,
    project_history_columns,
    read_valid_intervals,
    table_path,
)
from annals.sources.deliveries import replay_files
from annals.streaming import events, upkeep


def stream_cumulative_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains the latest snapshot from a stream of season rows that may arrive out of order."""
    warehouse = Warehouse.temporary(spark)
    seasons = _replay_table(spark, data_dir, "player_seasons")
    query = upkeep.maintain_snapshot(
        warehouse, seasons, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON
    )
    query.awaitTermination()
    snapshot = warehouse.table(upkeep.LIVE_SNAPSHOT).read()
    return project_history_columns(snapshot, "history_seasons", "latest_pts").drop(
        PLAYER_SPEC.snapshot_col
    )


def stream_scd2_upkeep(
    spark: SparkSession, data_dir: str, last_season: int = 2024
) -> DataFrame:
    """Maintains the SCD2 dimension from streaming states, including late data for past seasons."""
    warehouse = Warehouse.temporary(spark)
    intervals = read_valid_intervals(spark, data_dir)
    states = _replay_table(spark, data_dir, "player_states")
    season_range = (FIRST_SEASON, last_season)
    query = upkeep.maintain_dimension(
        warehouse, intervals, states, DIMENSION_SPEC, *season_range
    )
    query.awaitTermination()
    return warehouse.table(upkeep.LIVE_DIMENSION).read()


def stream_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the latest update per player and season, retaining deletes as tombstones."""
    warehouse = Warehouse.temporary(spark)
    updates = _replay_table(spark, data_dir, "season_updates")
    upkeep.maintain_facts(
        warehouse, updates, PLAYER_SPEC, UPDATE_FEED_SPEC
    ).awaitTermination()
    return warehouse.facts.read()


def stream_season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains each player's season totals and provisional class from streaming box scores."""
    warehouse = Warehouse.temporary(spark)
    table_name = "season_to_date"
    box_scores = _replay_table(spark, data_dir, "box_scores")
    totals = games.season_totals(box_scores)
    query = events.maintain_aggregate(
        warehouse, table_name, totals, PLAYER_SPEC.fact_key
    )
    query.awaitTermination()
    return warehouse.table(table_name).read()


def stream_weekly_class_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains weekly points per scoring class by joining box scores to the SCD2 dimension."""
    warehouse = Warehouse.temporary(spark)
    table_name = "weekly_class_scoring"
    box_scores = _replay_table(spark, data_dir, "box_scores")
    deduplicated = games.lines_once(
        box_scores, ["played_at"], ("player_name", "season", "pts")
    )
    lookup = PeriodLookup(
        warehouse.table("class_lookup"), DIMENSION_SPEC, FIRST_SEASON, STORED_VERSION
    )
    lookup.prepare(read_valid_intervals(spark, data_dir))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return games.weekly_class_totals(batch, lookup.intervals_for(batch, "season"))

    key_cols = ("week_start", "scoring_class")
    events.maintain_totals(
        warehouse, table_name, deduplicated, aggregate_batch, key_cols
    ).awaitTermination()
    return warehouse.table(table_name).read()


def stream_playing_spells(
    spark: SparkSession, data_dir: str, gap_days: int = 14
) -> DataFrame:
    """Sessionizes each player's games, merging sessions when a late box score bridges the gap."""
    warehouse = Warehouse.temporary(spark)
    table_name = "playing_spells"
    box_scores = _replay_table(spark, data_dir, "box_scores")
    sessions = games.line_spells(box_scores)
    gap = timedelta(days=gap_days)
    sum_cols = ("n_lines", "total_pts")
    query = events.maintain_sessions(
        warehouse, table_name, sessions, PLAYER_SPEC.keys, gap, sum_cols
    )
    query.awaitTermination()
    return warehouse.table(table_name).read()


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_files(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
