"""Read queries over the stored SCD Type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.basketball import games
from annals.basketball.model import DIMENSION_SPEC, FIRST_SEASON, PLAYER_SPEC
from annals.operators import intervals, scd2
from annals.operators.population import headcount
from annals.operators.skew import find_hot_keys
from annals.queries.inputs import STORED_VERSION, read, read_valid_intervals


def scd2_open(
    spark: SparkSession, data_dir: str, version: int = STORED_VERSION
) -> DataFrame:
    """Return each player's current state and its start season."""
    return scd2.open_records(
        read(spark, data_dir, "players_scd"), DIMENSION_SPEC, version
    )


def scd2_closed(
    spark: SparkSession, data_dir: str, version: int = STORED_VERSION
) -> DataFrame:
    """Return the closed intervals, which later seasons never change."""
    return scd2.closed_records(
        read(spark, data_dir, "players_scd"), DIMENSION_SPEC, version
    )


def scd2_as_of(spark: SparkSession, data_dir: str, season: int = 2010) -> DataFrame:
    """Return each player's state as of the given season."""
    states = intervals.state_as_of(
        read_valid_intervals(spark, data_dir), DIMENSION_SPEC, season
    )
    return states.withColumnRenamed("periods_in_state", "seasons_in_state")


def scd2_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the intervals to one row per player and season."""
    dimension = read_valid_intervals(spark, data_dir)
    states = intervals.expand_intervals(
        dimension, DIMENSION_SPEC, FIRST_SEASON, STORED_VERSION
    )
    return states.drop("start_season").withColumnRenamed("current_season", "season")


def class_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per season and state, with their mean time in that state so far."""
    counts = headcount(
        read_valid_intervals(spark, data_dir),
        DIMENSION_SPEC,
        FIRST_SEASON,
        STORED_VERSION,
    )
    return counts.withColumnsRenamed(
        {
            "current_season": "season",
            "n_entities": "n_players",
            "mean_stay": "mean_seasons_in_state",
        }
    )


def scd2_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deduplicated game line to the player's state as of that season."""
    raw_lines = read(spark, data_dir, "box_scores")
    lines = games.lines_once(raw_lines, known=(), also=("player_name", "season", "pts"))
    hot_keys = find_hot_keys(raw_lines, PLAYER_SPEC.fact_key)
    dimension = read_valid_intervals(spark, data_dir)
    return intervals.join_state_as_of(
        lines, dimension, DIMENSION_SPEC, "season", hot_keys
    )


def scd2_timeline_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which both a player's team and scoring state were unchanged."""
    teams = games.team_intervals(read(spark, data_dir, "box_scores"))
    states = read_valid_intervals(spark, data_dir)
    overlaps = intervals.intersect_intervals(
        teams, games.TEAM_HISTORY, states, DIMENSION_SPEC
    )
    return overlaps.withColumnsRenamed(
        {"left_start": "team_start", "right_start": "state_start"}
    )
