"""Entity resolution for players whose only identifier is their name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
)
from annals.functions.text import inches
from annals.operators.graph import connected_components, resolve_chains
from annals.operators.namesakes import MatchAttributes, disambiguate_names
from annals.operators.profiling import spelling_variants
from annals.operators.scd2 import scd2_from_facts
from annals.operators.skew import lookup_join
from annals.plans.dimension import store_version
from annals.plans.intake import validate_facts
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import read
from annals.sources.tables import TableSpec

IDENTITIES = "identities"


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a name that would split a player's history."""
    return spelling_variants(read(spark, data_dir, "player_seasons"), "player_name")


def name_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked by renames into connected components, labeled by their minimum name."""
    components = connected_components(
        read(spark, data_dir, "name_links"), "old_name", "new_name"
    )
    return components.withColumnsRenamed(
        {"node": "player_name", "least": "identity_name", "size": "group_size"}
    )


def rename_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve former names by following the latest renames, flagging chains that reach a cycle."""
    latest_name = F.max(F.struct("season", "link_id", "new_name"))["new_name"]
    edges = (
        read(spark, data_dir, "name_links")
        .filter(F.col("old_name") != F.col("new_name"))
        .groupBy("old_name")
        .agg(latest_name.alias("new_name"))
    )
    chains = resolve_chains(edges, "old_name", "new_name")
    return chains.withColumnsRenamed({"node": "old_name", "end": "current_name"})


def merged_identity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension over resolved identities, so a renamed player has a single history."""
    warehouse = Warehouse.temporary(spark)
    groups = name_identity_groups(spark, data_dir).drop("group_size")
    identities = (
        warehouse.table(IDENTITIES).overwrite(groups, TableSpec(groups.schema)).read()
    )
    resolved = (
        lookup_join(
            read(spark, data_dir, "player_seasons"), identities, PLAYER_SPEC.keys
        )
        .withColumn("player_name", F.coalesce("identity_name", "player_name"))
        .drop("identity_name")
    )
    with validate_facts(
        warehouse, resolved, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON
    ) as validated:
        intervals = scd2_from_facts(
            validated.rows, PLAYER_SPEC, DIMENSION_SPEC, FIRST_SEASON, LAST_SEASON
        )
        return store_version(warehouse, intervals, DIMENSION_SPEC, LAST_SEASON).read()


def namesake_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ``person_id`` to each distinct season row to disambiguate shared names.

    Players with the same name are distinguished by college, draft, country, height or era. Among
    revisions of a season, the one with the most games is preferred. Snapshots of the preferred
    rows keyed by ``person_id`` keep each career separate and complete.
    """

    def normalize(col_name: str) -> Column:
        normalized = F.regexp_replace(F.lower(F.trim(col_name)), r"^0+(?=[0-9])", "")
        return F.when(normalized != "", normalized)

    match_cols = [
        normalize(col_name) for col_name in ("college", "draft_year", "draft_number")
    ]
    attrs = MatchAttributes(
        match_cols, origin=normalize("country"), size=inches(F.col("height"))
    )
    seasons = read(spark, data_dir, "player_seasons")
    return disambiguate_names(
        seasons, "player_name", "season", attrs, completeness=F.col("gp")
    )
