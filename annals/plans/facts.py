"""Load and correct the fact tables, which are partitioned by period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.operators.corrections import get_latest_changes, get_invalid_changes
from annals.operators.profiling import entity_sketches
from annals.operators.sieve import filtered_semi_join
from annals.operators.skew import lookup_join
from annals.plans.erasure import exclude_erased
from annals.plans.warehouse import Warehouse
from annals.sources import delimited
from annals.sources.tables import TableSpec, Table
from annals.specs import CumulativeSpec, FeedSpec

LINES = "delivered_lines"
DELIVERED = "delivered_facts"
DELIVERY = "delivery"


def store_facts(warehouse: Warehouse, facts: DataFrame, spec: CumulativeSpec) -> Table:
    """Overwrite the fact table with ``facts``, which must have one row per key."""
    table_spec = TableSpec(facts.schema, spec.period, spec.fact_key)
    # Rebalance so that each task does not write a small file for every period.
    return warehouse.facts.overwrite(facts.hint("rebalance", spec.period), table_spec)


def store_raw_facts(
    warehouse: Warehouse, raw_facts: DataFrame, spec: CumulativeSpec
) -> Table:
    """Overwrite the raw fact table with unvalidated rows, excluding erased entities."""
    retained_df = exclude_erased(warehouse, raw_facts, spec.keys)
    return warehouse.table(DELIVERED).overwrite(
        retained_df, TableSpec(raw_facts.schema, spec.period)
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    line_key: Sequence[str],
    text_col: str,
    schema: StructType,
    spec: CumulativeSpec,
) -> DataFrame:
    """Load text lines into the raw fact table and return the full line log.

    Lines whose ``line_key`` is already logged are skipped; keying on file name alone skips whole
    files. New lines are logged as one numbered batch, and the fact and quarantine tables are then
    populated from the log. Reloading a file or failing between writes therefore never loses or
    duplicates rows.
    """
    line_log = warehouse.table(LINES)
    fact_table = warehouse.table(DELIVERED).create(TableSpec(schema, spec.period))
    new_batch_id = len(line_log.partitions())
    if new_batch_id:
        logged_keys = line_log.read().select(*line_key).distinct()
        lines = lookup_join(lines, logged_keys, line_key, "left_anti").select(
            *lines.columns
        )
    parsed_df = delimited.parse_lines(lines, text_col, schema, spec.fact_key)
    parsed_df = exclude_erased(warehouse, parsed_df, spec.keys).withColumn(
        DELIVERY, F.lit(new_batch_id)
    )
    line_log.create(TableSpec(parsed_df.schema, DELIVERY)).replace(
        parsed_df, [new_batch_id]
    )
    status = F.col(delimited.STATUS_COLUMN)
    for batch_id in range(fact_table.last_batch + 1, new_batch_id + 1):
        batch_df = line_log.read([batch_id])
        rejected_df = batch_df.filter(
            status.isin(delimited.MALFORMED, delimited.NO_KEY)
        )
        rejected_df = rejected_df.select(*lines.columns, status.alias("reason"))
        warehouse.quarantine("lines", str(batch_id), rejected_df)
        fact_table.append(
            batch_df.filter(status == delimited.LOADED).select(*schema.names),
            batch=batch_id,
        )
    return line_log.read().drop(DELIVERY)


def store_correctable_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    feed: DataFrame,
    spec: CumulativeSpec,
    feed_spec: FeedSpec,
) -> Table:
    """Write facts with the change-tracking columns used by ``merge_feed``."""
    null_tracking_cols = {
        name: F.lit(None).cast(feed.schema[name].dataType)
        for name in (feed_spec.sequence, *feed_spec.metadata)
    }
    tracked_facts = facts.withColumns(
        {**null_tracking_cols, feed_spec.deleted_col: F.lit(False)}
    )
    return store_facts(warehouse, tracked_facts, spec)


def merge_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    spec: CumulativeSpec,
    feed_spec: FeedSpec,
    load: str,
) -> Table:
    """Merge a change feed into the fact table, writing only the affected rows.

    Deleted keys are kept as tombstones, so merges are idempotent and order-independent.
    Invalid changes are quarantined under the name ``load``.
    """
    feed = exclude_erased(warehouse, feed, spec.keys)
    warehouse.quarantine("changes", load, get_invalid_changes(feed, feed_spec))
    changes = get_latest_changes(feed, feed_spec)
    table = warehouse.facts.create(
        TableSpec(changes.schema, spec.period, spec.fact_key)
    )
    existing_df = filtered_semi_join(
        table.read(), feed.select(*feed_spec.key).distinct(), feed_spec.key
    )
    return table.upsert(
        get_latest_changes(feed, feed_spec, existing_df).hint("rebalance", spec.period),
        feed_spec.key,
    )


def read_live_facts(warehouse: Warehouse, feed_spec: FeedSpec) -> DataFrame:
    """Read the merged facts, excluding soft-deleted rows."""
    return (
        warehouse.facts.read()
        .filter(~F.col(feed_spec.deleted_col))
        .drop(feed_spec.deleted_col)
    )


def store_sketches(
    warehouse: Warehouse, facts: DataFrame, spec: CumulativeSpec, group_col: str
) -> Table:
    """Merge the entities in ``facts`` into the stored HLL sketch for each group and period.

    Sketch unions do not double count, so new, late and duplicate rows need no special handling.
    """
    new_sketches = entity_sketches(facts, spec, group_col)
    table = warehouse.table(f"sketches/{group_col}").create(
        TableSpec(new_sketches.schema)
    )
    grouped_sketches = (
        table.read().unionByName(new_sketches).groupBy(group_col, spec.period)
    )
    return table.overwrite(
        grouped_sketches.agg(F.hll_union_agg("sketch").alias("sketch"))
    )
