"""Record-level jobs: fact versioning, dimension reference updates and erasure."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.basketball import names
from annals.basketball.model import (
    DIMENSION_SPEC,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_SPEC,
    SEASON_SCHEMA,
    UPDATE_SCHEMA,
    UPDATE_FEED_SPEC,
)
from annals.operators.cleaning import deduplicate_by_id
from annals.operators.intervals import compact
from annals.operators.versions import CLOSED, OPENED, STATUS, VERSION
from annals.plans import dimension, fact_versions, flows
from annals.plans.erasure import erase_entities
from annals.plans.facts import DELIVERED, store_raw_facts
from annals.plans.intake import screened, validate_states
from annals.plans.star import Star
from annals.plans.warehouse import Warehouse
from annals.queries.inputs import STORED_VERSION, read
from annals.session import overriding
from annals.sources.scratch import materialize
from annals.sources.tables import AGGREGATE_PUSHDOWN_CONF


def season_fact_versions(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Apply the change feed in out-of-order batches and return every version of each season row."""
    warehouse = Warehouse.temporary(spark)
    feed = read(spark, data_dir, "season_updates")
    quarantine = partial(warehouse.quarantine, "facts", "all")
    with screened(
        read(spark, data_dir, "player_seasons"), PLAYER_SPEC.fact_key, quarantine
    ) as validated:
        table = fact_versions.store_initial_versions(
            warehouse, validated.rows, UPDATE_SCHEMA, UPDATE_FEED_SPEC
        )
    for batch_id in range(num_batches):
        batch = feed.filter(
            F.pmod(F.xxhash64(UPDATE_FEED_SPEC.sequence), F.lit(num_batches))
            == batch_id
        )
        fact_versions.apply_change_batch(
            warehouse, batch, UPDATE_FEED_SPEC, load=f"delivery-{batch_id}"
        )
    opened_by = F.col(OPENED)
    closed_by = F.col(CLOSED)
    return table.read().select(
        *SEASON_SCHEMA.names,
        VERSION,
        opened_by["update_id"].alias("from_update"),
        closed_by["update_id"].alias("to_update"),
        opened_by["issued_at"].alias("valid_from"),
        closed_by["issued_at"].alias("valid_to"),
        STATUS,
    )


def star_schema_refresh(
    spark: SparkSession, data_dir: str, last_season: int = 2024
) -> DataFrame:
    """Link box scores to SCD2 intervals and report how new and late states affect each link."""
    warehouse = Warehouse.temporary(spark)
    stored = read(spark, data_dir, "players_scd")
    valid_intervals = dimension.import_valid_version(
        warehouse, stored, DIMENSION_SPEC, STORED_VERSION
    ).read()
    box_scores = deduplicate_by_id(read(spark, data_dir, "box_scores"), "line_id")
    star = Star(warehouse, DIMENSION_SPEC, fact_id="line_id", period="season")
    star.build(
        compact(valid_intervals, DIMENSION_SPEC, FIRST_SEASON, STORED_VERSION),
        box_scores,
    )
    before_refresh = star.joined().select(
        "line_id", F.col("start_season").alias("old_start")
    )
    states = read(spark, data_dir, "player_states")
    with validate_states(
        warehouse, states, DIMENSION_SPEC, FIRST_SEASON, last_season
    ) as validated:
        star.refresh(validated.rows, FIRST_SEASON, last_season)
    old_start = F.col("old_start")
    new_start = F.col("start_season")
    action = (
        F.when(new_start.isNull(), "waiting")
        .when(old_start.isNull(), "resolved")
        .when(old_start == new_start, "kept")
        .otherwise("moved")
    )
    output_cols = (
        *PLAYER_SPEC.fact_key,
        old_start,
        new_start.alias("new_start"),
        *DIMENSION_SPEC.tracked,
    )
    return (
        star.joined()
        .join(before_refresh, "line_id")
        .select("line_id", *output_cols, action.alias("action"))
    )


def player_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, erase players with a delete event, and count erased and retained rows."""
    warehouse = Warehouse.temporary(spark)
    raw_table = store_raw_facts(
        warehouse, read(spark, data_dir, "player_seasons"), PLAYER_SPEC
    )
    flows.backfill_snapshots(
        warehouse, raw_table.read(), PLAYER_SPEC, FIRST_SEASON, LAST_SEASON
    )
    dimension.build_version(
        warehouse, warehouse.snapshots.read(), DIMENSION_SPEC, LAST_SEASON
    )
    counts_before = _count_rows_by_season(warehouse, "n_before")
    delete_requests = read(spark, data_dir, "season_updates").filter(
        F.col(UPDATE_FEED_SPEC.kind) == UPDATE_FEED_SPEC.delete
    )
    keys_to_erase = names.expand_player_aliases(
        delete_requests, read(spark, data_dir, "name_links")
    )
    erase_entities(warehouse, keys_to_erase, PLAYER_SPEC.keys)
    retained_count = F.coalesce(F.sum("n_after"), F.lit(0))
    return (
        counts_before.unionByName(
            _count_rows_by_season(warehouse, "n_after"), allowMissingColumns=True
        )
        .groupBy("table_name", "season")
        .agg(
            (F.sum("n_before") - retained_count).alias("n_erased"),
            retained_count.alias("n_kept"),
        )
    )


def _count_rows_by_season(warehouse: Warehouse, count_col: str) -> DataFrame:
    tables = {
        "raw": (warehouse.table(DELIVERED), PLAYER_SPEC.period),
        "snapshots": (warehouse.snapshots, PLAYER_SPEC.snapshot_col),
        "dimension": (warehouse.dimension, DIMENSION_SPEC.start_col),
    }
    with overriding(warehouse.spark, AGGREGATE_PUSHDOWN_CONF):
        counts = (
            table.row_counts(season_col)
            .toDF("season", count_col)
            .withColumn("table_name", F.lit(name))
            for name, (table, season_col) in tables.items()
        )
        return materialize(reduce(DataFrame.union, counts))
