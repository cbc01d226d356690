"""Data quality checks and profiling for the raw and stored player tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
    SCORING_TIER_SPEC,
)
from annals.operators import audits, constraints, profiling
from annals.operators.cleaning import clean_rows
from annals.plans.facts import store_sketches
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import (
    STORED_VERSION,
    read,
    season_facts,
    read_valid_intervals,
)
from annals.sources.scratch import materialize


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate season fact keys, distinguishing exact duplicates from conflicts."""
    return constraints.find_key_violations(
        read(spark, data_dir, "player_seasons"), PLAYER_SPEC.fact_key
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged states whose scoring class is not one of the four allowed values."""
    states = read(spark, data_dir, "player_states")
    return constraints.find_domain_violations(
        states, SCORING_TIER_SPEC.column, SCORING_TIER_SPEC.labels
    )


def season_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows a backfill would load or reject, by season and rejection reason."""
    seasons = read(spark, data_dir, "player_seasons")
    profile = profiling.load_profile(
        seasons, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON, "pts"
    )
    return profile.withColumnRenamed("n_entities", "n_players")


def frequent_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find frequent values in the raw facts, such as placeholder names and dominant attributes."""
    seasons = read(spark, data_dir, "player_seasons")
    frequent_values = profiling.frequent_values(
        seasons, ("player_name", "college", "country"), min_support
    )
    return frequent_values.withColumnRenamed("n_rows", "estimated_rows")


def approx_pts_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 95),
) -> DataFrame:
    """Estimate scoring percentiles per season to check whether the class thresholds still fit."""
    return profiling.quantiles_by(
        season_facts(spark, data_dir), "season", "pts", percentiles
    )


def approx_players_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative distinct players by country from stored sketches."""
    warehouse = Warehouse.temporary(spark)
    seasons = read(spark, data_dir, "player_seasons")
    seasons = seasons.filter(F.col("season").between(FIRST_SEASON, LAST_SEASON))
    sketches = store_sketches(warehouse, seasons, PLAYER_SPEC, "country").read()
    return profiling.estimate_cumulative_entities(
        sketches, "country", "season"
    ).withColumnsRenamed(
        {"in_period": "players_in_season", "to_date": "players_to_date"}
    )


def snapshot_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows whose class, idle count or active flag contradicts their history."""
    return audits.audit_rows(read(spark, data_dir, "players"), PLAYER_SPEC)


def snapshot_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows that are missing or inconsistent with the previous season."""
    return audits.audit_continuity(
        read(spark, data_dir, "players"), PLAYER_SPEC, LAST_SEASON
    )


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, invalid ranges and stale rows in the stored dimension."""
    return audits.audit_intervals(
        read(spark, data_dir, "players_scd"), DIMENSION_SPEC, STORED_VERSION
    )


def scd2_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged historical states that are missing from or conflict with the stored dimension."""
    is_past = F.col("current_season").between(FIRST_SEASON, STORED_VERSION)
    staged = read(spark, data_dir, "player_states").filter(is_past)
    states = materialize(
        clean_rows(staged, DIMENSION_SPEC.state_key, DIMENSION_SPEC.domains)
    )
    return audits.reconcile(
        states, read_valid_intervals(spark, data_dir), DIMENSION_SPEC
    )


def scd2_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure SCD2 compression of the snapshots when tracking the class, active flag or both."""
    tracked_col_sets = {name: [name] for name in DIMENSION_SPEC.tracked} | {
        "both": DIMENSION_SPEC.tracked
    }
    players = read(spark, data_dir, "players")
    return profiling.interval_compression(
        players, DIMENSION_SPEC, STORED_VERSION, tracked_col_sets
    )
