"""Schemas and column specs for the player tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from annals.specs import CumulativeSpec, FeedSpec, ScdSpec, TierSpec

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Each scoring class threshold is an exclusive lower bound on points per game.
SCORING_TIER_SPEC = TierSpec(
    measure="pts",
    thresholds=((20, "star"), (15, "good"), (10, "average")),
    default="bad",
    column="scoring_class",
)

HISTORY_ONLY_SPEC = CumulativeSpec(
    keys=("player_name",),
    period="season",
    measures=("gp", "pts", "reb", "ast"),
    attributes=("height", "college", "country", "draft_year", "draft_number"),
    history_col="season_stats",
    snapshot_col="current_season",
)
TIERED_SPEC = replace(
    HISTORY_ONLY_SPEC, tier=SCORING_TIER_SPEC, idle_col="years_since_last_played"
)
PLAYER_SPEC = replace(TIERED_SPEC, active_col="isactive")

DIMENSION_SPEC = ScdSpec(
    keys=PLAYER_SPEC.keys,
    tracked=("scoring_class", "isactive"),
    period="current_season",
    start_col="start_season",
    end_col="end_season",
    domains=SCORING_TIER_SPEC.domains,
)

UPDATE_FEED_SPEC = FeedSpec(
    key=PLAYER_SPEC.fact_key,
    sequence="update_id",
    kind="change_kind",
    metadata=("issued_at",),
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT = FloatType()
_PLAYER_FIELDS = dict.fromkeys((*PLAYER_SPEC.keys, *PLAYER_SPEC.attributes), _TEXT)
_SEASON_FIELDS = dict(season=_INT, gp=_INT, pts=_FLOAT, reb=_FLOAT, ast=_FLOAT)
_STATE_FIELDS = dict(player_name=_TEXT, scoring_class=_TEXT, isactive=BooleanType())

SEASON_SCHEMA = _build_schema(**_PLAYER_FIELDS, **_SEASON_FIELDS)
SNAPSHOT_SCHEMA = _build_schema(
    **_PLAYER_FIELDS,
    season_stats=ArrayType(_build_schema(**_SEASON_FIELDS)),
    scoring_class=_TEXT,
    years_since_last_played=_INT,
    current_season=_INT,
    isactive=BooleanType(),
)
STATE_SCHEMA = _build_schema(**_STATE_FIELDS, current_season=_INT)
DIMENSION_SCHEMA = _build_schema(
    **_STATE_FIELDS, start_season=_INT, end_season=_INT, current_season=_INT
)
UPDATE_SCHEMA = _build_schema(
    update_id=_LONG,
    issued_at=TimestampNTZType(),
    change_kind=_TEXT,
    **_PLAYER_FIELDS,
    **_SEASON_FIELDS,
)
LINK_SCHEMA = _build_schema(link_id=_LONG, old_name=_TEXT, new_name=_TEXT, season=_INT)
EXPORT_SCHEMA = _build_schema(export_line_id=_LONG, file_name=_TEXT, raw_line=_TEXT)
GAME_LINE_SCHEMA = _build_schema(
    line_id=_LONG,
    game_id=_LONG,
    player_name=_TEXT,
    team=_TEXT,
    season=_INT,
    played_at=TimestampNTZType(),
    pts=_INT,
    reb=_INT,
    ast=_INT,
)
