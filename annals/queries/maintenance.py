"""Load, correction and maintenance jobs for the stored season and snapshot tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
    SCORING_TIER_SPEC,
    SEASON_SCHEMA,
    SNAPSHOT_SCHEMA,
    UPDATE_FEED_SPEC,
)
from annals.operators.corrections import apply_changes, get_latest_changes
from annals.operators.histories import POSITION_COL, explode_history, snapshot_at
from annals.operators.intervals import diff_intervals
from annals.operators.profiling import sample_entities
from annals.operators.scd2 import scd2_from_facts
from annals.operators.skew import lookup_join
from annals.plans import facts, snapshots
from annals.plans.intake import screened, validate_facts
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import clean_seasons, read, project_history_columns
from annals.sources.scratch import materialize


def season_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines into the season table and return the load status of every line."""
    warehouse = Warehouse.temporary(spark)
    lines = read(spark, data_dir, "season_exports")
    line_key = ("file_name", "export_line_id")
    load_log = facts.load_lines(
        warehouse, lines, line_key, "raw_line", SEASON_SCHEMA, PLAYER_SPEC
    )
    return load_log.drop("raw_line")


def season_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the season facts, then merge the change feed of late rows, corrections and deletes."""
    warehouse = Warehouse.temporary(spark)
    feed = read(spark, data_dir, "season_updates")
    raw_seasons = read(spark, data_dir, "player_seasons")
    quarantine = partial(warehouse.quarantine, "facts", "all")
    with screened(raw_seasons, PLAYER_SPEC.fact_key, quarantine) as validated:
        facts.store_correctable_facts(
            warehouse, validated.rows, feed, PLAYER_SPEC, UPDATE_FEED_SPEC
        )
    facts.merge_feed(
        warehouse, feed, PLAYER_SPEC, UPDATE_FEED_SPEC, load="season_updates"
    )
    return facts.read_live_facts(warehouse, UPDATE_FEED_SPEC).select(
        *SEASON_SCHEMA.names, UPDATE_FEED_SPEC.sequence
    )


def snapshot_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate corrections to the stored snapshots and return the changed rows."""
    warehouse = Warehouse.temporary(spark)
    raw_seasons = read(spark, data_dir, "player_seasons")
    feed = read(spark, data_dir, "season_updates")
    with validate_facts(
        warehouse, raw_seasons, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON, full_load=True
    ) as validated:
        snapshots.rebuild_snapshots(
            warehouse, validated.rows, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON
        )
        changes = snapshots.restate_snapshots(
            warehouse, validated.rows, feed, PLAYER_SPEC, UPDATE_FEED_SPEC
        )
    state_cols = ("history_length", PLAYER_SPEC.idle_col, SCORING_TIER_SPEC.column)
    return changes.select(*PLAYER_SPEC.snapshot_key, "change_type", *state_cols)


def scd2_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals added, removed or changed by corrections, building only affected players."""

    def build_intervals(seasons: DataFrame) -> DataFrame:
        return scd2_from_facts(
            seasons, PLAYER_SPEC, DIMENSION_SPEC, FIRST_SEASON, LAST_SEASON
        )

    changes = materialize(
        get_latest_changes(read(spark, data_dir, "season_updates"), UPDATE_FEED_SPEC)
    )
    affected_keys = changes.select(*PLAYER_SPEC.keys).distinct()
    raw_seasons = read(spark, data_dir, "player_seasons")
    old_facts = materialize(
        clean_seasons(
            lookup_join(raw_seasons, affected_keys, PLAYER_SPEC.keys, "left_semi")
        )
    )
    new_facts = apply_changes(old_facts, changes, UPDATE_FEED_SPEC)
    aliases = {"scoring_class": "class", "isactive": "active", "end_season": "end"}
    return diff_intervals(
        build_intervals(old_facts), build_intervals(new_facts), DIMENSION_SPEC
    ).withColumnsRenamed(
        {
            f"{side}_{name}": f"{side}_{aliases[name]}"
            for side in ("old", "new")
            for name in aliases
        }
    )


def late_history_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving seasons into the latest snapshot and return the patched histories."""
    warehouse = Warehouse.temporary(spark)
    latest_snapshot = snapshot_at(
        read(spark, data_dir, "players"), PLAYER_SPEC, LAST_SEASON
    )
    snapshots.import_snapshots(warehouse, latest_snapshot, PLAYER_SPEC)
    late_facts = materialize(clean_seasons(read(spark, data_dir, "new_seasons")))
    stored = snapshots.patch_snapshot(
        warehouse, late_facts, PLAYER_SPEC, LAST_SEASON
    ).read([LAST_SEASON])
    late_seasons = late_facts.groupBy("player_name").agg(
        F.collect_list("season").alias("late_seasons")
    )
    state_cols = (PLAYER_SPEC.idle_col, SCORING_TIER_SPEC.column)
    patched = stored.join(late_seasons, "player_name")
    return explode_history(patched, PLAYER_SPEC, "late_seasons", *state_cols).select(
        "player_name",
        POSITION_COL,
        *PLAYER_SPEC.element_fields,
        F.array_contains("late_seasons", F.col("season")).alias("is_late"),
        *state_cols,
    )


def snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing rows, invalid histories and incorrect states in a copy of the snapshots."""
    warehouse = Warehouse.temporary(spark)
    snapshots.import_snapshots(warehouse, read(spark, data_dir, "players"), PLAYER_SPEC)
    stored = snapshots.repair_stored_snapshots(
        warehouse, PLAYER_SPEC, LAST_SEASON
    ).read()
    return project_history_columns(stored, "history_length", "first_pts", "latest_pts")


def snapshot_retention(
    spark: SparkSession, data_dir: str, retention_seasons: int = 5
) -> DataFrame:
    """Archive all but the latest snapshots in a stored copy and report live and archived counts."""
    warehouse = Warehouse.temporary(spark)
    snapshots.import_snapshots(warehouse, read(spark, data_dir, "players"), PLAYER_SPEC)
    snapshots.archive_snapshots(warehouse, PLAYER_SPEC, LAST_SEASON, retention_seasons)
    warehouse.snapshots.free_space()
    return snapshots.storage_report(warehouse, PLAYER_SPEC)


def snapshot_reclassify(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = (24, 16, 8)
) -> DataFrame:
    """Rewrite all snapshots with new class thresholds and count rows by old and new class."""
    tier_spec = replace(
        SCORING_TIER_SPEC,
        thresholds=tuple(zip(thresholds, SCORING_TIER_SPEC.labels[:-1], strict=True)),
    )
    players = read(spark, data_dir, "players")
    return snapshots.reclassify_snapshots(
        Warehouse.temporary(spark), players, PLAYER_SPEC, tier_spec
    )


def player_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Store a deterministic sample of players with all their snapshots."""
    sample = sample_entities(
        read(spark, data_dir, "players"), PLAYER_SPEC.keys, fraction
    )
    stored = snapshots.import_snapshots(
        Warehouse.temporary(spark), sample, PLAYER_SPEC
    ).read()
    state_cols = (
        SCORING_TIER_SPEC.column,
        PLAYER_SPEC.idle_col,
        PLAYER_SPEC.active_col,
    )
    projected = stored.select(
        *PLAYER_SPEC.snapshot_key, *state_cols, PLAYER_SPEC.history_col
    )
    return project_history_columns(projected, "history_length")


def table_write_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the snapshots into a validated table partitioned by season and read them back."""
    players = read(spark, data_dir, "players")
    stored = snapshots.import_snapshots(
        Warehouse.temporary(spark), players, PLAYER_SPEC
    ).read()
    return project_history_columns(stored, "history_length", "first_pts", "latest_pts")


def table_recreate(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Drop a populated snapshot table, recreate it from the schema and seed it with one snapshot."""
    players = read(spark, data_dir, "players")
    table = snapshots.import_snapshots(Warehouse.temporary(spark), players, PLAYER_SPEC)
    table.drop()
    table.create(
        snapshots.snapshot_layout(SNAPSHOT_SCHEMA, PLAYER_SPEC, False), replace=True
    )
    table.replace(snapshot_at(players, PLAYER_SPEC, season), [season])
    return project_history_columns(
        table.read(), "history_length", "first_pts", "latest_pts"
    )
