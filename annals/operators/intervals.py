"""Query, repair and compare the validity intervals of an SCD Type 2 dimension.

The input is one version of a dimension (see ``scd2.valid_records``). Where stored intervals
overlap, the one with the latest start takes precedence. An entity has at most one interval
per start period, so its row count is bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annals.functions.predicates import (
    differs,
    differs_from_previous,
    matching_condition_names,
)
from annals.operators.scd2 import with_version, build_scd2, previous, valid_records
from annals.operators.skew import lookup_join
from annals.specs import ScdSpec

INTERVAL_ID_COL = "interval_id"


def state_as_of(intervals: DataFrame, scd: ScdSpec, period: int) -> DataFrame:
    """Return each entity's interval covering ``period``, with its duration as of that period."""
    covering = intervals.filter(
        F.lit(period).between(F.col(scd.start_col), F.col(scd.end_col))
    )
    return (
        covering.groupBy(*scd.keys)
        .agg(F.max(F.struct(scd.start_col, scd.end_col, *scd.tracked)).alias("_latest"))
        .select(*scd.keys, "_latest.*")
        .select(*scd.interval_columns)
        .withColumn("periods_in_state", period - F.col(scd.start_col) + 1)
    )


def expand_intervals(
    intervals: DataFrame, scd: ScdSpec, first: int, last: int
) -> DataFrame:
    """Explode intervals into one row per entity and covered period from ``first`` to ``last``.

    Each row includes its interval's start and the number of intervals covering the period.
    The shuffle happens before the explode, and the result stays partitioned by entity.
    """
    return _resolve_overlaps(intervals, scd, first, last, precedence=[scd.start_col])


def compact(intervals: DataFrame, scd: ScdSpec, first: int, last: int) -> DataFrame:
    """Rebuild version ``last``, resolving overlaps and merging adjacent equal-state intervals."""
    return build_scd2(expand_intervals(intervals, scd, first, last), scd, last)


def overlay_states(
    intervals: DataFrame, states: DataFrame, scd: ScdSpec, first: int, last: int
) -> DataFrame:
    """Apply ``states`` as per-period overrides to the intervals and compact the result.

    A late-arriving state can split an interval or merge two.
    """
    existing = intervals.select(*scd.interval_columns, F.lit(False).alias("_overrules"))
    overrides = states.filter(F.col(scd.period).isNotNull()).select(
        *scd.keys,
        *scd.tracked,
        F.col(scd.period).alias(scd.start_col),
        F.col(scd.period).alias(scd.end_col),
        F.lit(True).alias("_overrules"),
    )
    combined = existing.unionByName(overrides)
    precedence = ["_overrules", scd.start_col]
    return build_scd2(
        _resolve_overlaps(combined, scd, first, last, precedence), scd, last
    )


def join_state_as_of(
    facts: DataFrame,
    intervals: DataFrame,
    scd: ScdSpec,
    period_col: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Point-in-time join facts to their entity's state at ``period_col``, adding ``matched``.

    No fact is dropped or duplicated. The range condition is evaluated once per distinct entity
    and period; the facts, which may be skewed, only take part in an equi-join.
    """
    join_keys = (*scd.keys, period_col)
    states = (
        facts.select(*join_keys)
        .distinct()
        .join(intervals.select(*scd.interval_columns), list(scd.keys))
        .filter(F.col(period_col).between(F.col(scd.start_col), F.col(scd.end_col)))
        .groupBy(*join_keys)
        .agg(F.max(F.struct(scd.start_col, *scd.tracked)).alias("_latest"))
        .select(*join_keys, "_latest.*")
    )
    is_matched = F.col(scd.start_col).isNotNull().alias("matched")
    joined = lookup_join(facts, states, join_keys, hot=hot_keys)
    return joined.select(*facts.columns, *scd.tracked, scd.start_col, is_matched)


def intersect_intervals(
    left: DataFrame, left_scd: ScdSpec, right: DataFrame, right_scd: ScdSpec
) -> DataFrame:
    """Return the ranges where an entity's intervals in two dimensions overlap.

    ``left_start`` and ``right_start`` identify the two source intervals.
    """

    def prefix_bounds(df: DataFrame, scd: ScdSpec, prefix: str) -> DataFrame:
        renames = {scd.start_col: f"{prefix}_start", scd.end_col: f"{prefix}_end"}
        return df.select(*scd.interval_columns).withColumnsRenamed(renames)

    start = F.greatest("left_start", "right_start")
    end = F.least("left_end", "right_end")
    return (
        prefix_bounds(left, left_scd, "left")
        .join(prefix_bounds(right, right_scd, "right"), list(left_scd.keys))
        .filter(start <= end)
        .select(
            *left_scd.keys,
            "left_start",
            "right_start",
            *left_scd.tracked,
            *right_scd.tracked,
            start.alias(left_scd.start_col),
            end.alias(left_scd.end_col),
        )
    )


def rollback(
    dimension: DataFrame, scd: ScdSpec, version: int, target_version: int
) -> DataFrame:
    """Reconstruct an earlier version by truncating the intervals of a later one."""
    if target_version > version:
        raise ValueError(
            f"cannot roll version {version} back to the later version {target_version}"
        )
    intervals = valid_records(dimension, scd, version).filter(
        F.col(scd.start_col) <= target_version
    )
    truncated = intervals.withColumn(
        scd.end_col, F.least(scd.end_col, F.lit(target_version))
    )
    return with_version(truncated, scd, target_version)


def with_changed_columns(intervals: DataFrame, scd: ScdSpec) -> DataFrame:
    """Add the names of tracked columns changed since the previous interval (null for the first)."""
    entity_window = window_by_start(scd)
    changed_columns = matching_condition_names(
        {name: differs_from_previous([name], entity_window) for name in scd.tracked}
    )
    has_previous = F.lag(scd.start_col).over(entity_window).isNotNull()
    return intervals.withColumn(
        "changed_columns", F.when(has_previous, F.array_join(changed_columns, ","))
    )


def with_timeline_context(
    intervals: DataFrame, scd: ScdSpec, version: int
) -> DataFrame:
    """Add window-derived columns that are expensive to compute in reporting tools.

    These are each interval's sequence number, the previous and latest value of each tracked
    column, and whether the interval is the entity's current one.
    """
    entity_window = window_by_start(scd)
    unbounded_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last = F.lead(scd.start_col).over(entity_window).isNull()
    return intervals.select(
        *scd.interval_columns,
        F.row_number().over(entity_window).alias("interval_no"),
        *(
            F.lag(name).over(entity_window).alias(previous(name))
            for name in scd.tracked
        ),
        *(
            F.last(name).over(unbounded_window).alias(f"latest_{name}")
            for name in scd.tracked
        ),
        (is_last & (F.col(scd.end_col) == version)).alias("is_current"),
    )


def with_interval_ids(
    intervals: DataFrame, scd: ScdSpec, existing_ids: DataFrame | None
) -> DataFrame:
    """Add a unique surrogate key, preserving any already assigned in ``existing_ids``.

    A new ID is a hash of the entity key and start period, so it needs no sequence and is
    reproducible when the warehouse is rebuilt. Collisions do occur across billions of hashes;
    in that case the new interval is rehashed.
    """
    key_cols = list(scd.interval_key)
    if existing_ids is None:
        df = intervals.withColumn(INTERVAL_ID_COL, F.lit(None).cast("bigint"))
    else:
        df = intervals.join(
            existing_ids.select(*key_cols, INTERVAL_ID_COL), key_cols, "left"
        )
    collision_window = Window.partitionBy("_claim").orderBy(
        F.col(INTERVAL_ID_COL).isNull(), *key_cols
    )
    collision_rank = F.row_number().over(collision_window)
    interval_id = F.when(collision_rank == 1, F.col("_claim")).otherwise(
        F.xxhash64(*key_cols, collision_rank)
    )
    candidates = df.withColumn(
        "_claim", F.coalesce(INTERVAL_ID_COL, F.xxhash64(*key_cols))
    )
    return candidates.select(interval_id.alias(INTERVAL_ID_COL), *intervals.columns)


def diff_intervals(old: DataFrame, new: DataFrame, scd: ScdSpec) -> DataFrame:
    """Return added, removed and changed intervals, with their ``old_`` and ``new_`` values."""
    value_cols = (*scd.tracked, scd.end_col)
    before = old.select(*scd.interval_key, F.struct(*value_cols).alias("old"))
    after = new.select(*scd.interval_key, F.struct(*value_cols).alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in value_cols
    )
    return (
        before.join(after, list(scd.interval_key), "full")
        .filter(differs(F.col("old"), F.col("new")))
        .select(*scd.interval_key, change_type.alias("change_type"), *diff_cols)
    )


def window_by_start(scd: ScdSpec) -> WindowSpec:
    return Window.partitionBy(*scd.keys).orderBy(scd.start_col)


def _resolve_overlaps(
    intervals: DataFrame, scd: ScdSpec, first: int, last: int, precedence: Sequence[str]
) -> DataFrame:
    """Select the covering interval with the highest ``precedence`` values per entity and period."""
    start = F.greatest(scd.start_col, F.lit(first))
    end = F.least(scd.end_col, F.lit(last))
    return (
        intervals.filter(start <= end)
        .repartition(*scd.keys)
        .withColumn(scd.period, F.explode(F.sequence(start, end)))
        .groupBy(*scd.state_key)
        .agg(
            F.max(F.struct(*precedence, *scd.tracked)).alias("_winner"),
            F.count("*").cast("int").alias("n_covering"),
        )
        .select(*scd.state_key, "_winner.*", "n_covering")
    )
