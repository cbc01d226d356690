"""Build and maintain the snapshot table from facts that have one row per key."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.history import history_length, latest_value
from annals.functions.measures import assign_tier
from annals.operators.corrections import (
    apply_changes,
    diff_histories,
    get_latest_changes,
    patch_histories,
    repair_snapshots,
    upsert_rows,
)
from annals.operators.cumulative import backfill, cumulate, derive_state
from annals.operators.sieve import (
    build_key_filter,
    split_by_key_filter,
    filtered_semi_join,
)
from annals.plans.erasure import exclude_erased
from annals.plans.warehouse import Warehouse
from annals.sources.scratch import ScratchSpace
from annals.sources.tables import TableSpec, Table
from annals.specs import CumulativeSpec, FeedSpec, TierSpec

ARCHIVE = "snapshot_archive"


def snapshot_layout(
    schema: StructType, spec: CumulativeSpec, check_tier: bool = True
) -> TableSpec:
    """Return a table spec with one row per entity per period partition and optional tier checks."""
    domains = spec.tier.domains if spec.tier and check_tier else {}
    return TableSpec(schema, spec.snapshot_col, spec.snapshot_key, domains)


def read_snapshots_with_archive(
    warehouse: Warehouse, periods: Iterable[int] | None = None
) -> DataFrame:
    """Read snapshots, including their archived rows. All jobs read snapshots this way."""
    live_table, periods = warehouse.snapshots, (
        None if periods is None else list(periods)
    )
    archived_periods = [
        period
        for period in live_table.thinned_partitions()
        if periods is None or period in periods
    ]
    if not archived_periods:
        return live_table.read(periods)
    return live_table.read(periods).unionByName(
        _read_archive_only_rows(warehouse, archived_periods)
    )


def import_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, spec: CumulativeSpec
) -> Table:
    """Overwrite the snapshot table with externally built snapshots.

    Keys are validated. Labels are accepted as is, unless the table already rejects unknown ones.
    """
    table = warehouse.snapshots
    table_spec = snapshot_layout(
        snapshots.schema, spec, table.exists() and bool(table.layout.domains)
    )
    retained_df = exclude_erased(warehouse, snapshots, spec.keys)
    return table.overwrite(retained_df, table_spec, check_first=True)


def rebuild_snapshots(
    warehouse: Warehouse, facts: DataFrame, spec: CumulativeSpec, first: int, last: int
) -> Table:
    """Overwrite the snapshot table with a full backfill of a period range."""
    snapshots = backfill(facts, spec, first, last)
    table_spec = snapshot_layout(snapshots.schema, spec)
    return warehouse.snapshots.overwrite(snapshots, table_spec, range(first, last + 1))


def add_snapshots(
    warehouse: Warehouse, facts: DataFrame, spec: CumulativeSpec, first: int, last: int
) -> Table:
    """Write the snapshots for a period range, building on the preceding snapshot.

    Also initializes a missing or empty table. Other periods are left unchanged,
    and a rerun overwrites the range.
    """
    table = warehouse.snapshots
    if not table.exists():
        table.create(snapshot_layout(backfill(facts, spec, first, last).schema, spec))
    prior_periods = [period for period in table.partitions() if period < first]
    if prior_periods and prior_periods[-1] != first - 1:
        raise ValueError(
            f"snapshot {first} needs snapshot {first - 1}; the last is {prior_periods[-1]}"
        )
    previous_df = read_snapshots_with_archive(warehouse, [first - 1])
    if first == last:
        snapshots = cumulate(previous_df, facts, spec, last)
    else:
        snapshots = backfill(facts, spec, first, last, previous_df)
    return table.replace(snapshots, range(first, last + 1))


def restate_snapshots(
    warehouse: Warehouse,
    facts: DataFrame,
    feed: DataFrame,
    spec: CumulativeSpec,
    feed_spec: FeedSpec,
) -> DataFrame:
    """Propagate a feed of corrections to ``facts`` through the stored snapshots.

    Only corrected entities are rebuilt, and only rows from their earliest corrected period onward
    are written. Returns the snapshot rows whose history changed.
    """
    table = warehouse.snapshots
    entity_keys = list(spec.keys)
    snapshot_key = list(spec.snapshot_key)
    stored_periods = table.partitions()
    first = stored_periods[0]
    last = stored_periods[-1]
    original_snapshot = read_snapshots_with_archive(warehouse, [last])
    with ScratchSpace(warehouse.spark) as scratch:
        in_range_df = feed.filter(F.col(spec.period).between(first, last))
        changes = scratch.keep(
            get_latest_changes(
                exclude_erased(warehouse, in_range_df, entity_keys), feed_spec
            )
        )
        corrected_entities = scratch.keep(
            changes.groupBy(*entity_keys).agg(F.min(spec.period).alias("_since"))
        )
        # Spark greatly underestimates these tables' sizes, so use join hints to prevent broadcasts.
        corrected_facts = apply_changes(
            filtered_semi_join(facts, corrected_entities, entity_keys),
            changes.hint("merge"),
            feed_spec,
        )
        rebuilt_df = backfill(corrected_facts, spec, first, last).join(
            corrected_entities.hint("shuffle_hash"), entity_keys
        )
        rebuilt_df = rebuilt_df.filter(F.col(spec.snapshot_col) >= F.col("_since"))
        rebuilt_df = scratch.keep(rebuilt_df.drop("_since"))
        obsolete_keys = _find_obsolete_keys(corrected_entities, rebuilt_df, spec, last)
        table.upsert(rebuilt_df, snapshot_key, obsolete_keys)
        if table.thinned_partitions():
            warehouse.table(ARCHIVE).upsert(
                rebuilt_df.limit(0), snapshot_key, obsolete_keys
            )
    if not table.has_upserts:
        # The table was fully rewritten, so there are no separate upsert files to read.
        return diff_histories(
            original_snapshot,
            read_snapshots_with_archive(warehouse, [last]),
            spec,
            last,
        )
    upserted_df = table.latest_upsert([last])
    _, old_histories = split_by_key_filter(
        original_snapshot, build_key_filter(upserted_df, entity_keys), entity_keys
    )
    new_histories = upserted_df.groupBy(*entity_keys).agg(
        *(F.max(name).alias(name) for name in (spec.snapshot_col, spec.history_col))
    )
    return diff_histories(
        old_histories.hint("merge"), new_histories, spec, last, partial=True
    )


def patch_snapshot(
    warehouse: Warehouse, late_facts: DataFrame, spec: CumulativeSpec, period: int
) -> Table:
    """Merge late-arriving facts into the snapshot for ``period`` without reading earlier facts."""
    late_facts = exclude_erased(warehouse, late_facts, spec.keys)
    patched_df = patch_histories(
        read_snapshots_with_archive(warehouse, [period]), late_facts, spec, period
    )
    return warehouse.snapshots.replace(patched_df, [period])


def repair_stored_snapshots(
    warehouse: Warehouse, spec: CumulativeSpec, last: int
) -> Table:
    """Repair the stored snapshots up to ``last``, writing only the changed rows.

    Rows are quarantined before being overwritten, so no data is lost.
    """
    table = warehouse.snapshots
    snapshot_key = list(spec.snapshot_key)
    existing_df = read_snapshots_with_archive(warehouse)
    repaired_df = repair_snapshots(
        existing_df, spec, min(table.partitions(), default=last), last
    )
    with ScratchSpace(warehouse.spark) as scratch:
        changed_df = scratch.keep(
            repaired_df.select(*existing_df.columns).subtract(existing_df)
        )
        overwritten_df = existing_df.join(
            changed_df, snapshot_key, "left_semi"
        ).withColumn("reason", F.lit("repaired"))
        warehouse.add_to_quarantine("snapshots", "repair", overwritten_df)
        return table if changed_df.isEmpty() else table.upsert(changed_df, snapshot_key)


def upgrade_snapshots(
    warehouse: Warehouse, spec: CumulativeSpec, schema: StructType
) -> Table:
    """Migrate a history-only table to ``schema``, deriving the state columns defined by ``spec``.

    Only the existing table is read, and it remains readable until the new one is complete.
    """
    table = warehouse.snapshots
    table_spec = snapshot_layout(schema, spec)
    upgraded_df = derive_state(read_snapshots_with_archive(warehouse), spec)
    return table.overwrite(upgraded_df, table_spec, table.partitions())


def reclassify_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, spec: CumulativeSpec, tier: TierSpec
) -> DataFrame:
    """Write ``snapshots`` with tier labels recomputed from each row's history using new thresholds.

    Rows without a history keep their label, and existing label validation stays enabled.
    Returns row counts by period, old label and new label.
    """
    old_tier = F.col(tier.column)
    computed_tier = assign_tier(latest_value(spec, tier.measure), tier)
    new_tier = F.when(history_length(spec) > 0, computed_tier).otherwise(old_tier)
    import_snapshots(
        warehouse, snapshots.withColumn(tier.column, new_tier), replace(spec, tier=tier)
    )
    transitions = snapshots.groupBy(
        spec.snapshot_col, old_tier.alias("old_class"), new_tier.alias("new_class")
    )
    return transitions.agg(F.count("*").alias("n_rows"))


def archive_snapshots(
    warehouse: Warehouse, spec: CumulativeSpec, last: int, keep: int
) -> Table:
    """Archive snapshots older than the retention window of ``keep`` periods ending at ``last``.

    Each entity's latest row stays in the live table, so that table loses no history. Rows are
    archived before being deleted, and re-archiving a row overwrites it. The live table tracks
    which periods have archived rows so that ``read_snapshots_with_archive`` can find them.
    """
    live_table = warehouse.snapshots
    snapshot_key = list(spec.snapshot_key)
    archived_periods = live_table.thinned_partitions()
    archive_table = warehouse.table(ARCHIVE).create(
        live_table.layout, replace=not archived_periods
    )
    expired_periods = [
        period for period in live_table.partitions() if period <= last - keep
    ]
    latest_keys = (
        live_table.read()
        .groupBy(*spec.keys)
        .agg(F.max(spec.snapshot_col).alias(spec.snapshot_col))
    )
    with ScratchSpace(warehouse.spark) as scratch:
        retained_keys = scratch.keep(
            latest_keys.filter(F.col(spec.snapshot_col) <= last - keep)
        )
        archivable_df = live_table.read(expired_periods).join(
            retained_keys, snapshot_key, "left_anti"
        )
        periods = [
            period
            for (period,) in archivable_df.select(spec.snapshot_col)
            .distinct()
            .collect()
        ]
        if periods:
            expired_df = live_table.read(periods)
            to_archive_df = expired_df.join(retained_keys, snapshot_key, "left_anti")
            archived_df = archive_table.read(set(periods) & set(archived_periods))
            archive_table.replace(
                upsert_rows(archived_df, to_archive_df, snapshot_key), periods
            )
            live_table.replace(
                expired_df.join(retained_keys, snapshot_key, "left_semi"),
                periods,
                thinned=True,
            )
    return archive_table


def storage_report(warehouse: Warehouse, spec: CumulativeSpec) -> DataFrame:
    """Count the rows and history elements per period in the live and archive tables."""

    def get_history_lengths(df: DataFrame, is_live: bool) -> DataFrame:
        length = history_length(spec).alias("length")
        return df.select(spec.snapshot_col, length, F.lit(is_live).alias("is_live"))

    live_flag = F.col("is_live")
    length = F.col("length")
    archived_df = _read_archive_only_rows(
        warehouse, warehouse.snapshots.thinned_partitions()
    )
    combined_df = get_history_lengths(warehouse.snapshots.read(), True).union(
        get_history_lengths(archived_df, False)
    )
    return combined_df.groupBy(spec.snapshot_col).agg(
        F.count_if(live_flag).alias("n_live"),
        F.count_if(~live_flag).alias("n_archived"),
        F.sum(F.when(live_flag, length).otherwise(0)).alias("live_elements"),
        F.sum(F.when(live_flag, 0).otherwise(length)).alias("archived_elements"),
    )


def _find_obsolete_keys(
    corrected_entities: DataFrame,
    rebuilt_df: DataFrame,
    spec: CumulativeSpec,
    last: int,
) -> DataFrame:
    """Return the snapshot keys to delete after a restatement.

    Snapshots have no gaps, so only rows before an entity's first rebuilt row can become obsolete.
    """
    start_periods = rebuilt_df.groupBy(*spec.keys).agg(
        F.min(spec.snapshot_col).alias("_start")
    )
    last_obsolete_period = F.coalesce(F.col("_start") - 1, F.lit(last))
    return (
        corrected_entities.join(start_periods.hint("merge"), list(spec.keys), "left")
        .filter(F.col("_since") <= last_obsolete_period)
        .select(
            *spec.keys,
            F.explode(F.sequence("_since", last_obsolete_period)).alias(
                spec.snapshot_col
            ),
        )
    )


def _read_archive_only_rows(warehouse: Warehouse, periods: list[int]) -> DataFrame:
    """Read archived rows whose key is not in the live table, since live rows take precedence."""
    live_table = warehouse.snapshots
    archive_table = warehouse.table(ARCHIVE)
    return archive_table.read(periods).join(
        live_table.read(periods), list(live_table.layout.key), "left_anti"
    )
