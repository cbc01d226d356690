"""Player and career queries over a single stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball.model import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC
from annals.operators import histories
from annals.queries.inputs import NEW_SEASON, read, project_history_columns


def snapshot_at(spark: SparkSession, data_dir: str, season: int = 2000) -> DataFrame:
    """Returns the player snapshot as of the given season."""
    snapshot = histories.snapshot_at(
        read(spark, data_dir, "players"), PLAYER_SPEC, season
    )
    return project_history_columns(
        snapshot, "history_length", "first_pts", "latest_pts"
    )


def current_state(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Returns each player's scoring class and active flag, sorted by name."""
    return histories.current_state(
        read(spark, data_dir, "players"), PLAYER_SPEC, season
    )


def flatten_history(
    spark: SparkSession, data_dir: str, season: int = 2000, player: str | None = None
) -> DataFrame:
    """Explodes a snapshot to one row per player and season played, optionally for one player."""
    player_filter = None if player is None else F.col("player_name") == player
    return histories.flatten_history(
        read(spark, data_dir, "players"), PLAYER_SPEC, season, player_filter
    )


def player_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the season history of the players who appear in the new season."""
    lookup_players = read(spark, data_dir, "new_seasons").filter(
        F.col("season") == NEW_SEASON
    )
    players = read(spark, data_dir, "players")
    return histories.lookup_histories(players, PLAYER_SPEC, LAST_SEASON, lookup_players)


def first_vs_latest(
    spark: SparkSession, data_dir: str, season: int = 1998
) -> DataFrame:
    """Returns each player's latest scoring as a percentage of their first season's."""
    report = histories.first_vs_latest(
        read(spark, data_dir, "players"), PLAYER_SPEC, season, "pts"
    )
    return report.select("player_name", "scoring_class", "performance")


def career_totals(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Returns each player's career games played, per-game averages and peak scoring season."""
    stats = ("pts", "reb", "ast")
    players = read(spark, data_dir, "players")
    totals = histories.lifetime_totals(
        players, PLAYER_SPEC, season, "gp", stats, peak="pts"
    )
    renames = {f"mean_{stat}": f"career_{stat}" for stat in stats}
    return totals.withColumnsRenamed({"n_periods": "n_seasons", **renames})


def history_trend(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Compares scoring with each player's first and previous seasons and adds a rolling average."""
    return histories.history_trend(
        read(spark, data_dir, "players"), PLAYER_SPEC, season, "pts"
    )


def activity_bitmask(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Encodes each player's active seasons as an integer bitmask."""
    players = read(spark, data_dir, "players")
    bitmasks = histories.build_activity_bitmask(
        players, PLAYER_SPEC, FIRST_SEASON, season, recent=5
    )
    return bitmasks.withColumnsRenamed(
        {
            "active_bits": "played_bits",
            "n_active": "n_played",
            "n_recent": "n_last_five",
        }
    )
