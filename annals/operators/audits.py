"""Data quality checks for stored tables. Each returns one row per failing row and ``problem``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.history import (
    history_length,
    derive_state_columns,
    is_valid_history,
    coalesce_to_empty_array,
)
from annals.functions.predicates import any_of, differs, differs_from_previous
from annals.operators.intervals import join_state_as_of, window_by_start
from annals.operators.scd2 import invalid_records, valid_records
from annals.specs import CumulativeSpec, ScdSpec

PROBLEM_COL = "problem"


def audit_rows(snapshots: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Find snapshot rows whose history is empty, invalid or inconsistent with their state columns."""
    is_empty = history_length(spec) == 0
    is_malformed = ~is_empty & ~is_valid_history(spec)
    check_names = {spec.idle_col: "wrong_idle", spec.active_col: "wrong_flag"}
    has_valid_history = ~F.col("_no_history") & ~F.col("_bad_history")
    checks = {"no_history": F.col("_no_history"), "bad_history": F.col("_bad_history")}
    for column, expected in derive_state_columns(spec).items():
        checks[check_names.get(column, "wrong_class")] = has_valid_history & differs(
            F.col(column), expected
        )
    flagged_df = snapshots.withColumns(
        {"_no_history": is_empty, "_bad_history": is_malformed}
    )
    return _explode_failed_checks(flagged_df, checks, *spec.snapshot_key)


def audit_continuity(
    snapshots: DataFrame, spec: CumulativeSpec, last_period: int
) -> DataFrame:
    """Find rows up to ``last_period`` that are inconsistent with the entity's previous snapshot.

    Entities must not disappear, histories are append-only, non-null attributes must not become
    null, and inactive entities must keep their tier.
    """
    window = Window.partitionBy(*spec.keys).orderBy(spec.snapshot_col)
    compared_cols = [name for name in spec.snapshot_columns if name not in spec.keys]
    next_period = F.col(spec.snapshot_col) + 1

    def next_value(name: str) -> Column:
        return F.col(f"_later_{name}")

    history = coalesce_to_empty_array(F.col(spec.history_col))
    violations = {
        "history_rewritten": F.slice(
            coalesce_to_empty_array(next_value(spec.history_col)), 1, F.size(history)
        )
        != history,
        "attribute_erased": any_of(
            F.col(name).isNotNull() & next_value(name).isNull()
            for name in spec.attributes
        ),
    }
    if spec.tier and spec.active_col:
        tier_changed = differs(F.col(spec.tier.column), next_value(spec.tier.column))
        violations["idle_class_changed"] = ~next_value(spec.active_col) & tier_changed
    is_missing = differs(next_value(spec.snapshot_col), next_period)
    checks = {"missing_row": is_missing} | {
        name: ~is_missing & failed for name, failed in violations.items()
    }
    pairs = (
        snapshots.filter(F.col(spec.snapshot_col) <= last_period)
        .withColumns(
            {f"_later_{name}": F.lead(name).over(window) for name in compared_cols}
        )
        .filter(F.col(spec.snapshot_col) < last_period)
    )
    return _explode_failed_checks(
        pairs, checks, *spec.keys, next_period.alias(spec.snapshot_col)
    )


def audit_intervals(dimension: DataFrame, scd: ScdSpec, version: int) -> DataFrame:
    """Find stale rows, invalid ranges, overlaps, gaps, unmerged intervals and missing open rows."""
    window = window_by_start(scd)
    start = F.col(scd.start_col)
    end = F.col(scd.end_col)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_adjacent = F.lag(end).over(window) + 1 == start
    checks = {
        "overlap": start <= max_previous_end,
        "gap": start > max_previous_end + 1,
        "unmerged": is_adjacent & ~differs_from_previous(scd.tracked, window),
        "no_open_row": F.lead(start).over(window).isNull()
        & (F.greatest(max_previous_end, end) < version),
    }
    invalid_df = invalid_records(dimension, scd, version).withColumnRenamed(
        "reason", PROBLEM_COL
    )
    problems = _explode_failed_checks(
        valid_records(dimension, scd, version), checks, *scd.interval_key
    )
    return problems.unionByName(invalid_df.select(*scd.interval_key, PROBLEM_COL))


def reconcile(states: DataFrame, intervals: DataFrame, scd: ScdSpec) -> DataFrame:
    """Find states that are missing from a dimension (``uncovered``) or mismatched (``differs``).

    The dimension's values are returned in ``stored_`` columns alongside the source values.
    """
    source_df = states.select(*scd.state_key, F.struct(*scd.tracked).alias("_offered"))
    checks = {
        "uncovered": ~F.col("matched"),
        "differs": F.col("matched") & (F.struct(*scd.tracked) != F.col("_offered")),
    }
    stored_cols = (F.col(name).alias(f"stored_{name}") for name in scd.tracked)
    joined_df = join_state_as_of(source_df, intervals, scd, scd.period)
    return _explode_failed_checks(
        joined_df, checks, *scd.state_key, "_offered.*", *stored_cols
    )


def _explode_failed_checks(
    df: DataFrame, checks: Mapping[str, Column], *output_cols: Column | str
) -> DataFrame:
    failed_checks = F.array(*(F.when(failed, name) for name, failed in checks.items()))
    checked_df = df.select(*output_cols, failed_checks.alias(PROBLEM_COL))
    return checked_df.withColumn(PROBLEM_COL, F.explode_outer(PROBLEM_COL)).filter(
        F.col(PROBLEM_COL).isNotNull()
    )
