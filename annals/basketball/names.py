"""Player alias resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.operators.graph import connected_components
from annals.operators.skew import lookup_join

# Sentinel that scorers enter for unidentified players. It does not refer to a real player.
PLACEHOLDER_NAME = "Unknown Player"


def expand_player_aliases(players_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each ``player_name`` and all aliases transitively linked to it by name changes."""
    requested_df = (
        players_df.select("player_name")
        .filter(F.col("player_name") != PLACEHOLDER_NAME)
        .distinct()
    )
    edges_df = links_df.filter(
        (F.col("old_name") != PLACEHOLDER_NAME)
        & (F.col("new_name") != PLACEHOLDER_NAME)
    )
    components_df = connected_components(
        edges_df, "old_name", "new_name"
    ).withColumnRenamed("node", "player_name")
    matched_ids_df = (
        components_df.join(requested_df, "player_name", "left_semi")
        .select("least")
        .distinct()
    )
    aliases_df = lookup_join(
        components_df, matched_ids_df, ["least"], "left_semi"
    ).select("player_name")
    return requested_df.union(aliases_df).distinct()
