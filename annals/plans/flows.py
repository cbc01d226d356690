"""End-to-end pipelines that validate raw input and load it into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from annals.operators.histories import current_state, first_vs_latest
from annals.plans.dimension import advance_version, build_version
from annals.plans.intake import IngestionReport, validate_facts, validate_states
from annals.plans.snapshots import (
    add_snapshots,
    rebuild_snapshots,
    read_snapshots_with_archive,
)
from annals.plans.warehouse import Warehouse
from annals.sources.tables import TableSpec, Table
from annals.specs import CumulativeSpec, ScdSpec

CURRENT_STATE = "reports/current_state"
PERFORMANCE = "reports/performance"


def backfill_snapshots(
    warehouse: Warehouse,
    raw_facts: DataFrame,
    spec: CumulativeSpec,
    first: int,
    last: int,
) -> IngestionReport:
    """Rebuild the snapshot table from the raw facts in a period range."""
    with validate_facts(
        warehouse, raw_facts, spec, first, last, full_load=True
    ) as batch:
        rebuild_snapshots(warehouse, batch.rows, spec, first, last)
    return batch.report


def load_period(
    warehouse: Warehouse, raw_facts: DataFrame, spec: CumulativeSpec, period: int
) -> IngestionReport:
    """Build the snapshot for ``period`` from the previous snapshot and that period's raw facts."""
    with validate_facts(warehouse, raw_facts, spec, period, period) as batch:
        add_snapshots(warehouse, batch.rows, spec, period, period)
    return batch.report


def catch_up_snapshots(
    warehouse: Warehouse,
    raw_facts: DataFrame,
    spec: CumulativeSpec,
    first: int,
    last: int,
    periods_per_write: int = 16,
) -> IngestionReport:
    """Build the snapshots for a period range, resuming from the first missing one.

    Periods without facts still get a snapshot. Each pass writes up to ``periods_per_write``
    snapshots, which also bounds the work lost if the run is interrupted.
    """
    pending = _pending_periods(warehouse.snapshots, first, last)
    if not pending:
        return IngestionReport()
    with validate_facts(warehouse, raw_facts, spec, pending.start, last) as batch:
        for start in pending[::periods_per_write]:
            end = min(start + periods_per_write - 1, last)
            add_snapshots(warehouse, batch.rows, spec, start, end)
    return batch.report


def advance_dimension(
    warehouse: Warehouse, raw_states: DataFrame, scd: ScdSpec, first: int, last: int
) -> IngestionReport:
    """Validate raw states and write a dimension version for each period in the range, in order."""
    with validate_states(warehouse, raw_states, scd, first, last) as batch:
        for period in range(first, last + 1):
            advance_version(warehouse, batch.rows, scd, period)
    return batch.report


def catch_up_dimension(
    warehouse: Warehouse, raw_states: DataFrame, scd: ScdSpec, first: int, last: int
) -> IngestionReport:
    """Build the dimension versions for a period range, resuming from the first missing one."""
    pending = _pending_periods(warehouse.dimension, first, last)
    if not pending:
        return IngestionReport()
    return advance_dimension(warehouse, raw_states, scd, pending.start, last)


def close_period(
    warehouse: Warehouse,
    raw_facts: DataFrame,
    spec: CumulativeSpec,
    scd: ScdSpec,
    period: int,
) -> IngestionReport:
    """Add a period's snapshot and advance the dimension from it, skipping completed steps."""
    report = catch_up_snapshots(warehouse, raw_facts, spec, period, period)
    if _pending_periods(warehouse.dimension, period, period):
        advance_version(
            warehouse, read_snapshots_with_archive(warehouse, [period]), scd, period
        )
    return report


def facts_to_dimension(
    warehouse: Warehouse,
    raw_facts: DataFrame,
    spec: CumulativeSpec,
    scd: ScdSpec,
    first: int,
    last: int,
) -> IngestionReport:
    """Write all snapshots, the sorted current-state report and the last two dimension versions.

    The earlier version is a full build, and the later one is derived from it incrementally.
    """
    report = backfill_snapshots(warehouse, raw_facts, spec, first, last)
    snapshots = warehouse.snapshots.read()
    current_state_df = current_state(snapshots, spec, last)
    table_spec = TableSpec(
        current_state_df.schema, key=spec.keys, domains=spec.tier.domains
    )
    warehouse.table(CURRENT_STATE).overwrite(
        current_state_df, table_spec, check_first=True
    )
    build_version(warehouse, snapshots, scd, last - 1, check_labels=True)
    advance_version(warehouse, snapshots, scd, last)
    return report


def facts_to_performance(
    warehouse: Warehouse,
    raw_facts: DataFrame,
    spec: CumulativeSpec,
    first: int,
    last: int,
) -> IngestionReport:
    """Write all snapshots, then build the first-versus-latest report from the last one."""
    report = backfill_snapshots(warehouse, raw_facts, spec, first, last)
    performance_df = first_vs_latest(
        warehouse.snapshots.read([last]), spec, last, spec.tier.measure
    )
    warehouse.table(PERFORMANCE).overwrite(
        performance_df, TableSpec(performance_df.schema)
    )
    return report


def _pending_periods(table: Table, first: int, last: int) -> range:
    """Return the periods from the first one without a complete partition through ``last``."""
    missing = set(range(first, last + 1)) - set(table.partitions())
    return range(min(missing, default=last + 1), last + 1)
