"""League-wide reports."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
    SCORING_TIER_SPEC,
)
from annals.functions.history import history_length
from annals.operators import population
from annals.operators.histories import extract_distinct_facts, performance
from annals.operators.ranking import PLACE, top_overall, top_per_group, with_ranks
from annals.operators.scd2 import build_scd2
from annals.queries.inputs import read, season_facts


def most_improved(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the active players most improved since their first season, per season and class."""
    group_cols = ("current_season", "scoring_class")
    candidates = (
        read(spark, data_dir, "players")
        .filter(F.col("isactive") & (history_length(PLAYER_SPEC) >= 2))
        .select(
            *group_cols,
            "player_name",
            performance(PLAYER_SPEC, "pts", single_precision=True),
        )
        .filter(F.col("scoring_class").isNotNull() & F.col("performance").isNotNull())
    )
    top_players = top_per_group(
        candidates, group_cols, [F.desc("performance"), "player_name"], top_n
    )
    return top_players.select(*group_cols, PLACE, "player_name", "performance")


def longest_star_runs(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the longest runs of consecutive seasons as an active star player."""
    players = read(spark, data_dir, "players")
    stars = players.filter((F.col("scoring_class") == "star") & F.col("isactive"))
    runs = build_scd2(stars, DIMENSION_SPEC, LAST_SEASON).select(
        "player_name",
        "start_season",
        "end_season",
        (F.col("end_season") - F.col("start_season") + 1).alias("n_seasons"),
        (F.col("end_season") == LAST_SEASON).alias("ongoing"),
    )
    return top_overall(
        runs, [-F.col("n_seasons"), "start_season", "player_name"], top_n
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, retired, returned and still-retired players per season."""
    counts = population.growth_accounting(read(spark, data_dir, "players"), PLAYER_SPEC)
    return counts.withColumnRenamed("n_entities", "n_players")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active fraction of each entry cohort by number of seasons since entry."""
    retention = population.cohort_retention(
        read(spark, data_dir, "players"), PLAYER_SPEC
    )
    return retention.withColumnsRenamed(
        {"cohort": "cohort_season", "periods_since": "seasons_since"}
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize player state transitions between consecutive seasons."""
    transitions = population.transitions(
        read(spark, data_dir, "players"), DIMENSION_SPEC
    )
    return transitions.withColumnsRenamed(
        {
            "previous_scoring_class": "from_class",
            "previous_isactive": "from_active",
            "scoring_class": "to_class",
            "isactive": "to_active",
        }
    )


def class_mix_forecast(
    spark: SparkSession, data_dir: str, num_seasons: int = 10
) -> DataFrame:
    """Forecast the state distribution of current players for the next ``num_seasons`` seasons."""
    players = read(spark, data_dir, "players")
    states = product(SCORING_TIER_SPEC.labels, (True, False))
    forecast = population.forecast_state_distribution(
        players, DIMENSION_SPEC, list(states), LAST_SEASON, num_seasons
    )
    return forecast.withColumnsRenamed(
        {"current_season": "season", "expected": "expected_players"}
    )


def roster_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of season, country and class."""
    players = read(spark, data_dir, "players")
    cube = population.snapshot_cube(players, PLAYER_SPEC, ("country", "scoring_class"))
    return cube.withColumnsRenamed(
        {
            "by_current_season": "by_season",
            "by_scoring_class": "by_class",
            "n_entities": "n_players",
        }
    )


def comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each comeback with the number of seasons missed and the scoring before and after."""
    return population.comebacks(
        season_facts(spark, data_dir), PLAYER_SPEC
    ).withColumnsRenamed(
        {
            "season": "return_season",
            "periods_away": "seasons_away",
            "tier_before": "class_before",
            "tier_after": "class_after",
        }
    )


def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career survival curves by first-season class, right-censoring ongoing careers."""
    facts = season_facts(spark, data_dir)
    curves = population.survival_curves(facts, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON)
    return curves.withColumnsRenamed(
        {"first_tier": "first_class", "age": "career_year"}
    )


def league_standing_report(
    spark: SparkSession,
    data_dir: str,
    season: int = LAST_SEASON,
    player: str | None = None,
) -> DataFrame:
    """Return per-season league ranks from one snapshot, optionally filtered to one player."""
    league_facts = extract_distinct_facts(
        read(spark, data_dir, "players"), PLAYER_SPEC, season
    )
    selected_facts = (
        league_facts
        if player is None
        else league_facts.filter(F.col("player_name") == player)
    )
    ranked = with_ranks(selected_facts, league_facts, "season", ("pts", "reb", "ast"))
    return ranked.withColumnRenamed("group_size", "n_players")
