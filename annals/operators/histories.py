"""Query the nested history arrays of a single stored snapshot.

Every snapshot contains the full history, so each function takes the period to read. The history
is stored within each row, so no ``groupBy`` or window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.history import (
    array_sum,
    first_value,
    history_values,
    latest_value,
    coalesce_to_empty_array,
)
from annals.functions.measures import percent_of
from annals.specs import CumulativeSpec

POSITION_COL = "history_pos"
MAX_BITS = 63


def snapshot_at(snapshots: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """Return the snapshot rows for ``period``."""
    return snapshots.filter(F.col(spec.snapshot_col) == period)


def current_state(snapshots: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """Return each entity's tier and active flag, globally sorted by key."""
    state = snapshot_at(snapshots, spec, period).select(
        *spec.keys, spec.tier.column, spec.active_col
    )
    return state.orderBy(*(F.asc_nulls_last(name) for name in spec.keys))


def flatten_history(
    snapshots: DataFrame, spec: CumulativeSpec, period: int, where: Column | None = None
) -> DataFrame:
    """Return one fact row per history element, optionally filtering the snapshot by ``where``."""
    snapshot = snapshot_at(snapshots, spec, period)
    filtered = snapshot if where is None else snapshot.filter(where)
    return filtered.select(*spec.keys, F.inline(spec.history_col))


def extract_distinct_facts(
    snapshots: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Flatten and deduplicate histories, keeping the last element for each non-null period."""
    periods = history_values(spec, spec.period)

    def is_last_in_period(item: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(periods), item[spec.period])
            == F.size(periods) - index
        )

    deduplicated = F.filter(spec.history_col, is_last_in_period)
    return flatten_history(
        snapshots.withColumn(spec.history_col, deduplicated), spec, period
    )


def explode_history(
    snapshot: DataFrame, spec: CumulativeSpec, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per history element, with its 1-based position and ``passthrough_cols``."""
    exploded = snapshot.select(
        *spec.keys,
        *passthrough_cols,
        F.posexplode(spec.history_col).alias("_at", "_of"),
    )
    return exploded.select(
        *exploded.columns[:-2], (F.col("_at") + 1).alias(POSITION_COL), "_of.*"
    )


def lookup_histories(
    snapshots: DataFrame, spec: CumulativeSpec, period: int, lookup_keys: DataFrame
) -> DataFrame:
    """Return history elements for the entities in ``lookup_keys``, ignoring duplicate keys."""
    distinct_keys = lookup_keys.select(*spec.keys).distinct()
    matched = snapshot_at(snapshots, spec, period).join(
        distinct_keys, list(spec.keys), "left_semi"
    )
    return explode_history(matched, spec)


def performance(
    spec: CumulativeSpec, measure: str, single_precision: bool = False
) -> Column:
    """Return the latest value of a measure as a percentage of its first value."""
    ratio = percent_of(
        latest_value(spec, measure), first_value(spec, measure), single_precision
    )
    return ratio.alias("performance")


def first_vs_latest(
    snapshots: DataFrame,
    spec: CumulativeSpec,
    period: int,
    measure: str,
    single_precision: bool = False,
) -> DataFrame:
    """Return each entity's tier, idle count, first and latest measure, and ``performance``."""
    return snapshot_at(snapshots, spec, period).select(
        *spec.keys,
        *([spec.tier.column] if spec.tier else []),
        *([spec.idle_col] if spec.idle_col else []),
        first_value(spec, measure).alias(f"first_{measure}"),
        latest_value(spec, measure).alias(f"latest_{measure}"),
        performance(spec, measure, single_precision),
    )


def lifetime_totals(
    snapshots: DataFrame,
    spec: CumulativeSpec,
    period: int,
    weight: str,
    measures: Sequence[str],
    peak: str,
) -> DataFrame:
    """Return each entity's total weight, weighted means of ``measures``, and peak value and period.

    Elements with a null period are ignored. Only positive weights count towards totals and means.
    """
    dated_items = F.filter(
        coalesce_to_empty_array(F.col(spec.history_col)),
        lambda item: item[spec.period].isNotNull(),
    )
    weighted_items = F.filter("_dated", lambda item: item[weight] > 0)

    def weighted_mean(measure: str) -> Column:
        non_null_items = F.filter("_weighted", lambda item: item[measure].isNotNull())
        products = F.transform(
            non_null_items, lambda item: item[measure].cast("double") * item[weight]
        )
        return F.try_divide(
            array_sum(products, "double"), array_sum(non_null_items[weight])
        )

    peak_items = F.filter("_dated", lambda item: item[peak] == F.col("_peak"))
    return (
        snapshot_at(snapshots, spec, period)
        .withColumn("_dated", dated_items)
        .withColumns(
            {"_weighted": weighted_items, "_peak": F.array_max(F.col("_dated")[peak])}
        )
        .select(
            *spec.keys,
            F.size("_dated").alias("n_periods"),
            array_sum(F.col("_weighted")[weight]).alias(f"total_{weight}"),
            *(weighted_mean(measure).alias(f"mean_{measure}") for measure in measures),
            F.col("_peak").alias(f"peak_{peak}"),
            F.array_min(peak_items[spec.period]).alias(f"peak_{spec.period}"),
        )
    )


def history_trend(
    snapshots: DataFrame,
    spec: CumulativeSpec,
    period: int,
    measure: str,
    window_size: int = 3,
) -> DataFrame:
    """Return trend metrics for a measure, one row per history element.

    Includes its percentage of the first and previous values, a rolling mean and a running maximum.
    """
    exploded = snapshot_at(snapshots, spec, period).select(
        *spec.keys,
        history_values(spec, measure).alias("_values"),
        F.posexplode(history_values(spec, spec.period)).alias("_at", spec.period),
    )
    index = F.col("_at")
    value = F.get("_values", index)
    recent = [
        F.get("_values", index - offset).cast("double") for offset in range(window_size)
    ]
    rolling_sum = sum(F.coalesce(item, F.lit(0.0)) for item in recent)
    rolling_count = sum(item.isNotNull().cast("int") for item in recent)
    return exploded.select(
        *spec.keys,
        (index + 1).alias(POSITION_COL),
        spec.period,
        value.alias(measure),
        percent_of(value, F.get("_values", 0)).alias("vs_first"),
        percent_of(value, F.get("_values", index - 1)).alias("vs_previous"),
        F.try_divide(rolling_sum, rolling_count).alias(f"rolling_{measure}"),
        F.array_max(F.slice("_values", 1, index + 1)).alias(f"best_{measure}"),
    )


def build_activity_bitmask(
    snapshots: DataFrame, spec: CumulativeSpec, first: int, period: int, recent: int
) -> DataFrame:
    """Encode the active periods since ``first`` as a bitmask whose lowest bit is ``period``.

    Also derives the number of active periods, the number within the last ``recent`` periods and
    the longest consecutive run.
    """
    if not (0 <= period - first < MAX_BITS and 0 <= recent <= MAX_BITS):
        raise ValueError(f"a bitmask holds from 1 to {MAX_BITS} periods")

    def set_bit(bitmask: Column, active_period: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (period - active_period).cast("int")
        )
        return F.when(
            active_period.between(first, period), bitmask.bitwiseOR(bit)
        ).otherwise(bitmask)

    periods = coalesce_to_empty_array(history_values(spec, spec.period))
    bitmask = F.col("active_bits")
    return (
        snapshot_at(snapshots, spec, period)
        .withColumn(
            "active_bits", F.aggregate(periods, F.lit(0).cast("bigint"), set_bit)
        )
        .select(
            *spec.keys,
            bitmask,
            F.bit_count(bitmask).alias("n_active"),
            F.bit_count(bitmask.bitwiseAND(2**recent - 1)).alias("n_recent"),
            F.length(F.array_max(F.split(F.bin(bitmask), "0"))).alias("longest_run"),
        )
    )
