"""Player histories derived from individual game lines (box score rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball import games
from annals.basketball.model import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC
from annals.functions.history import array_sum, history_values, format_periods
from annals.functions.predicates import any_null
from annals.operators.constraints import NULL_KEY
from annals.operators.cumulative import backfill
from annals.plans.facts import store_facts
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import read


def box_scores_to_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game lines into a season fact table and quarantine lines with null keys."""
    warehouse = Warehouse.temporary(spark)
    lines = read(spark, data_dir, "box_scores")
    rejected = lines.filter(any_null(PLAYER_SPEC.fact_key)).withColumn(
        "reason", F.lit(NULL_KEY)
    )
    warehouse.quarantine("game_lines", "all", rejected)
    return store_facts(warehouse, games.season_averages(lines), PLAYER_SPEC).read()


def player_team_snapshots(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("player_name", "team")
) -> DataFrame:
    """Build cumulative snapshots of each player's stats with every team they played for."""
    spec = games.record_spec(keys)
    facts = games.record_facts(read(spark, data_dir, "box_scores"), keys)
    return backfill(facts, spec, FIRST_SEASON, LAST_SEASON).select(
        *spec.snapshot_key,
        format_periods(spec).alias("history_seasons"),
        array_sum(history_values(spec, "n_lines")).alias("total_lines"),
        array_sum(history_values(spec, "pts")).alias("total_pts"),
        spec.idle_col,
        spec.active_col,
    )


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season-to-date and career-to-date totals per player and game day."""
    return games.daily_running_totals(read(spark, data_dir, "box_scores"))


def game_class_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's streaks of consecutive games in the same scoring class."""
    return games.class_streaks(read(spark, data_dir, "box_scores"))


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team stints with their validity ranges."""
    return games.team_stints(read(spark, data_dir, "box_scores"))
