"""Column expressions for reading the nested history array of a snapshot row.

Each expression selects only the field it needs, enabling nested column pruning in Parquet scans.
Null history arrays and null elements are handled without raising errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from annals.functions.measures import assign_tier
from annals.specs import CumulativeSpec


def coalesce_to_empty_array(values: Column) -> Column:
    return F.coalesce(values, F.array())


def history_values(spec: CumulativeSpec, field: str) -> Column:
    """Extract ``field`` from each history element, preserving array order."""
    return F.col(spec.history_col)[field]


def history_length(spec: CumulativeSpec) -> Column:
    """Return the number of history elements, or 0 if the history is null."""
    return F.coalesce(F.array_size(history_values(spec, spec.period)), F.lit(0))


def first_value(spec: CumulativeSpec, field: str) -> Column:
    return F.try_element_at(history_values(spec, field), F.lit(1))


def latest_value(spec: CumulativeSpec, field: str) -> Column:
    return F.try_element_at(history_values(spec, field), F.lit(-1))


def format_periods(spec: CumulativeSpec) -> Column:
    """Format the history periods as a comma-separated string."""
    return F.array_join(history_values(spec, spec.period).cast("array<string>"), ",")


def array_sum(values: Column, result_type: str = "bigint") -> Column:
    """Sum the elements of an array, treating null elements as 0."""
    zero = F.lit(0).cast(result_type)
    return F.aggregate(values, zero, lambda acc, value: acc + F.coalesce(value, zero))


def derive_state_columns(spec: CumulativeSpec) -> dict[str, Column]:
    """Derive the tier, idle count and active flag from the latest element, keyed by column name."""
    idle_periods = F.col(spec.snapshot_col) - latest_value(spec, spec.period)
    state_cols = {}
    if spec.tier:
        state_cols[spec.tier.column] = assign_tier(
            latest_value(spec, spec.tier.measure), spec.tier
        )
    if spec.idle_col:
        state_cols[spec.idle_col] = idle_periods
    if spec.active_col:
        state_cols[spec.active_col] = idle_periods == 0
    return state_cols


def is_valid_history(spec: CumulativeSpec) -> Column:
    """Check that the history is non-empty, strictly increasing and not later than the snapshot."""
    periods = history_values(spec, spec.period)
    is_increasing = periods == F.sort_array(F.array_distinct(F.array_compact(periods)))
    return (
        (history_length(spec) > 0)
        & is_increasing
        & (F.array_max(periods) <= F.col(spec.snapshot_col))
    )
