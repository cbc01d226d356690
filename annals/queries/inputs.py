"""Input table readers and views shared across queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball import model
from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
)
from annals.functions.history import (
    first_value,
    history_length,
    latest_value,
    format_periods,
)
from annals.operators.cleaning import clean_rows, clean_sifted_rows
from annals.operators.scd2 import valid_records

# The stored snapshots end at LAST_SEASON; the stored dimension ends one season earlier.
NEW_SEASON = LAST_SEASON + 1
STORED_VERSION = LAST_SEASON - 1

SCHEMAS = {
    "player_seasons": model.SEASON_SCHEMA,
    "new_seasons": model.SEASON_SCHEMA,
    "season_updates": model.UPDATE_SCHEMA,
    "season_exports": model.EXPORT_SCHEMA,
    "name_links": model.LINK_SCHEMA,
    "players": model.SNAPSHOT_SCHEMA,
    "players_scd": model.DIMENSION_SCHEMA,
    "player_states": model.STATE_SCHEMA,
    "box_scores": model.GAME_LINE_SCHEMA,
    "customer": "c_custkey bigint",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "events": "ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def clean_seasons(
    df: DataFrame,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
    sifted: bool = False,
) -> DataFrame:
    """Return the valid rows in a season range, deduplicated by player and season.

    With ``sifted``, the input is scanned three times so that few rows are sorted and shuffled.
    """
    clean_fn = clean_sifted_rows if sifted else clean_rows
    return clean_fn(
        df.filter(F.col("season").between(first, last)), PLAYER_SPEC.fact_key
    )


def season_facts(spark: SparkSession, data_dir: str, sifted: bool = False) -> DataFrame:
    return clean_seasons(read(spark, data_dir, "player_seasons"), sifted=sifted)


def read_valid_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the stored dimension."""
    return valid_records(
        read(spark, data_dir, "players_scd"), DIMENSION_SPEC, STORED_VERSION
    )


def project_history_columns(snapshots: DataFrame, *col_names: str) -> DataFrame:
    """Replace the nested history in player snapshots with the requested scalar columns."""
    expressions: dict[str, Column] = {
        "history_seasons": format_periods(PLAYER_SPEC),
        "history_length": history_length(PLAYER_SPEC),
        "first_pts": first_value(PLAYER_SPEC, "pts"),
        "latest_pts": latest_value(PLAYER_SPEC, "pts"),
    }
    columns = snapshots.columns
    history_index = columns.index(PLAYER_SPEC.history_col)
    scalar_cols = (expressions[name].alias(name) for name in col_names)
    return snapshots.select(
        *columns[:history_index], *scalar_cols, *columns[history_index + 1 :]
    )
