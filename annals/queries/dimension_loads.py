"""Build, update and repair the SCD Type 2 dimension tracking scoring class and activity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball import jobs
from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
)
from annals.operators import scd2
from annals.operators.cleaning import clean_rows
from annals.operators.histories import snapshot_at
from annals.operators.intervals import with_changed_columns
from annals.plans import dimension, flows
from annals.plans.intake import validate_states
from annals.plans.snapshots import import_snapshots
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import NEW_SEASON, STORED_VERSION, read, table_path


def seasons_to_dimension(
    spark: SparkSession, data_dir: str, last: int = LAST_SEASON
) -> DataFrame:
    """Run the pipeline end to end: raw seasons, snapshots, full build, one incremental update."""
    warehouse = Warehouse.temporary(spark)
    source_path = table_path(data_dir, "player_seasons")
    jobs.seasons_to_dimension(spark, source_path, warehouse.folder, FIRST_SEASON, last)
    return warehouse.dimension.read([last])


def scd2_build(
    spark: SparkSession, data_dir: str, as_of: int = STORED_VERSION
) -> DataFrame:
    """Build and write the dimension from the stored snapshots through season ``as_of``."""
    players = read(spark, data_dir, "players")
    table = dimension.build_version(
        Warehouse.temporary(spark), players, DIMENSION_SPEC, as_of
    )
    return table.read([as_of])


def scd2_incremental(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Apply one season of staged states to the stored dimension, retaining both versions."""
    warehouse = _warehouse_with_valid_dimension(spark, data_dir, season - 1)
    states = read(spark, data_dir, "player_states")
    flows.advance_dimension(warehouse, states, DIMENSION_SPEC, season, season)
    return warehouse.dimension.read([season])


def scd2_catch_up(spark: SparkSession, data_dir: str, last: int = 2024) -> DataFrame:
    """Apply the first pending season, then resume in a second run to apply the rest."""
    warehouse = _warehouse_with_valid_dimension(spark, data_dir, STORED_VERSION)
    source_path = table_path(data_dir, "player_states")
    first = STORED_VERSION + 1
    for end_season in (first, last):
        jobs.apply_states(spark, source_path, warehouse.folder, first, end_season)
    return warehouse.dimension.read(range(first, last + 1))


def season_close(
    spark: SparkSession, data_dir: str, season: int = NEW_SEASON
) -> DataFrame:
    """Close a season by adding its snapshot and updating the dimension from it."""
    warehouse = Warehouse.temporary(spark)
    players = read(spark, data_dir, "players")
    import_snapshots(
        warehouse, snapshot_at(players, PLAYER_SPEC, season - 1), PLAYER_SPEC
    )
    dimension.build_version(warehouse, players, DIMENSION_SPEC, season - 1)
    jobs.close_season(
        spark, table_path(data_dir, "new_seasons"), warehouse.folder, season
    )
    return warehouse.dimension.read([season])


def scd2_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a copy of the dimension and return the extended, closed and opened rows."""
    warehouse = _warehouse_with_dimension_copy(spark, data_dir)
    states = read(spark, data_dir, "player_states")
    with validate_states(
        warehouse, states, DIMENSION_SPEC, LAST_SEASON, LAST_SEASON
    ) as validated:
        return dimension.upsert_version(
            warehouse, validated.rows, DIMENSION_SPEC, LAST_SEASON
        )


def scd2_late_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving states to a copy of the dimension and return affected players' rows."""
    warehouse = _warehouse_with_dimension_copy(spark, data_dir)
    states = read(spark, data_dir, "player_states")
    season_range = (FIRST_SEASON, STORED_VERSION)
    with validate_states(warehouse, states, DIMENSION_SPEC, *season_range) as validated:
        return dimension.apply_late_states(
            warehouse, validated.rows, DIMENSION_SPEC, *season_range
        )


def scd2_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dimension, resolving overlaps and merging adjacent intervals of equal state."""
    warehouse = _warehouse_with_valid_dimension(spark, data_dir, STORED_VERSION)
    table = dimension.compact_version(
        warehouse, DIMENSION_SPEC, FIRST_SEASON, STORED_VERSION
    )
    return table.read([STORED_VERSION])


def scd2_rollback(spark: SparkSession, data_dir: str, target: int = 2015) -> DataFrame:
    """Roll the stored dimension back to an earlier version without reading the snapshots."""
    warehouse = _warehouse_with_dimension_copy(spark, data_dir)
    return dimension.roll_back(warehouse, DIMENSION_SPEC, STORED_VERSION, target).read(
        [target]
    )


def scd2_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension with a surrogate key, current flag, and previous and latest class."""
    warehouse = Warehouse.temporary(spark)
    stored = read(spark, data_dir, "players_scd")
    table = dimension.publish_version(warehouse, stored, DIMENSION_SPEC, STORED_VERSION)
    renames = {
        f"{prefix}_scoring_class": f"{prefix}_class"
        for prefix in ("previous", "latest")
    }
    return (
        table.read()
        .drop("previous_isactive", "latest_isactive")
        .withColumnsRenamed(renames)
    )


def scd2_bridge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, extending unchanged states across missing snapshots."""
    players = read(spark, data_dir, "players")
    return scd2.build_scd2(players, DIMENSION_SPEC, STORED_VERSION, bridge_gaps=True)


def scd2_attributes(
    spark: SparkSession,
    data_dir: str,
    tracked: tuple[str, ...] = ("height", "college", "country"),
) -> DataFrame:
    """Build a dimension of descriptive attributes, listing the changed columns per interval."""
    scd = replace(DIMENSION_SPEC, tracked=tracked, domains={})
    intervals = scd2.build_scd2(read(spark, data_dir, "players"), scd, LAST_SEASON)
    return with_changed_columns(intervals, scd)


def scd_previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's state alongside the player's previous state."""
    return _rename_previous_period(_read_with_previous_state(spark, data_dir))


def scd_change_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row with its previous state and a flag for the start of a new streak."""
    return _rename_previous_period(
        scd2.flag_changes(_read_with_previous_state(spark, data_dir), DIMENSION_SPEC)
    )


def scd_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row with its previous state, change flag and streak number."""
    flagged = scd2.flag_changes(
        _read_with_previous_state(spark, data_dir), DIMENSION_SPEC
    )
    return _rename_previous_period(scd2.number_streaks(flagged, DIMENSION_SPEC))


def scd2_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the open intervals that the staged season will extend."""
    return scd2.extend_unchanged(_staged_changes(spark, data_dir))


def scd2_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the intervals that state changes will close and open."""
    return scd2.split_changed(_staged_changes(spark, data_dir))


def scd2_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the new intervals for staged players with no open interval."""
    return scd2.open_new(_staged_changes(spark, data_dir))


def _read_with_previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.with_previous_state(
        read(spark, data_dir, "players"), DIMENSION_SPEC, STORED_VERSION
    )


def _rename_previous_period(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(scd2.PREVIOUS_PERIOD, "previous_season")


def _staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read(spark, data_dir, "player_states").filter(
        F.col("current_season") == LAST_SEASON
    )
    states = clean_rows(staged, DIMENSION_SPEC.state_key, DIMENSION_SPEC.domains)
    return scd2.label_changes(
        read(spark, data_dir, "players_scd"), states, DIMENSION_SPEC, LAST_SEASON
    )


def _warehouse_with_valid_dimension(
    spark: SparkSession, data_dir: str, version: int
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    dimension.import_valid_version(
        warehouse, read(spark, data_dir, "players_scd"), DIMENSION_SPEC, version
    )
    return warehouse


def _warehouse_with_dimension_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    stored = read(spark, data_dir, "players_scd")
    dimension.import_dimension(warehouse, stored, DIMENSION_SPEC, STORED_VERSION)
    return warehouse
