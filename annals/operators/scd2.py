"""Full and incremental builds of an SCD Type 2 dimension from a state table.

A state table, such as a cumulative snapshot table, has one row per entity and period. Tracked
values are compared with null-safe equality, so null is treated as a regular state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annals.functions.predicates import any_of, differs
from annals.operators.cumulative import build_change_points
from annals.specs import CumulativeSpec, ScdSpec

PREVIOUS_PERIOD = "previous_period"
CHANGE_FLAG = "change_indicator"
STREAK = "streak_identifier"
BRANCH = "branch"


def previous(name: str) -> str:
    """Return the name of the lag column that ``with_previous_state`` adds for a tracked column."""
    return f"previous_{name}"


def with_previous_state(
    states: DataFrame, scd: ScdSpec, as_of: int | None = None
) -> DataFrame:
    """Return states up to ``as_of``, each with the entity's previous period and tracked values."""
    if as_of is not None:
        states = states.filter(F.col(scd.period) <= as_of)
    entity_window = _entity_period_window(scd)
    return states.select(
        *scd.state_key,
        *scd.tracked,
        F.lag(scd.period).over(entity_window).alias(PREVIOUS_PERIOD),
        *(
            F.lag(name).over(entity_window).alias(previous(name))
            for name in scd.tracked
        ),
    )


def flag_changes(df: DataFrame, scd: ScdSpec, bridge_gaps: bool = False) -> DataFrame:
    """Add a change flag to ``with_previous_state`` output: 1 if the row breaks a run, else 0.

    A run ends when a tracked value changes or, unless ``bridge_gaps`` is set, a period is missing.
    """
    is_change = any_of(
        differs(F.col(name), F.col(previous(name))) for name in scd.tracked
    )
    if not bridge_gaps:
        is_change |= F.col(PREVIOUS_PERIOD) + 1 < F.col(scd.period)
    return df.withColumn(
        CHANGE_FLAG, (F.col(PREVIOUS_PERIOD).isNotNull() & is_change).cast("int")
    )


def number_streaks(df: DataFrame, scd: ScdSpec) -> DataFrame:
    """Number each entity's runs from 0, given the output of ``flag_changes``."""
    frame = _entity_period_window(scd).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(STREAK, F.sum(CHANGE_FLAG).over(frame))


def collapse_states(
    states: DataFrame, scd: ScdSpec, bridge_gaps: bool = False
) -> DataFrame:
    """Collapse each run of equal states into an interval, using one shuffle and one sort."""
    return (
        number_streaks(
            flag_changes(with_previous_state(states, scd), scd, bridge_gaps), scd
        )
        .groupBy(*scd.keys, STREAK, *scd.tracked)
        .agg(
            F.min(scd.period).alias(scd.start_col), F.max(scd.period).alias(scd.end_col)
        )
        .drop(STREAK)
    )


def build_scd2(
    states: DataFrame, scd: ScdSpec, as_of: int, bridge_gaps: bool = False
) -> DataFrame:
    """Build version ``as_of`` of the dimension from all states up to that period."""
    intervals = collapse_states(
        states.filter(F.col(scd.period) <= as_of), scd, bridge_gaps
    )
    return with_version(intervals, scd, as_of)


def scd2_from_facts(
    facts: DataFrame, spec: CumulativeSpec, scd: ScdSpec, first: int, last: int
) -> DataFrame:
    """Build the dimension directly from facts, equivalent to ``build_scd2`` over a backfill.

    Supports tracking the tier, active flag or attributes, which can only change in a period with
    a fact or the one after it. Only those periods get a snapshot row, so the cost scales with
    the number of facts rather than with entities times periods.
    """
    if {spec.idle_col, spec.snapshot_col} & set(scd.tracked):
        raise ValueError("a column that changes in every period needs every snapshot")
    entity_window = _entity_period_window(scd)
    states = with_previous_state(build_change_points(facts, spec, first, last), scd)
    is_start = F.col(PREVIOUS_PERIOD).isNull() | (F.col(CHANGE_FLAG) == 1)
    bounds = {
        scd.start_col: F.col(scd.period),
        scd.end_col: F.lead(scd.period, default=last + 1).over(entity_window) - 1,
    }
    starts = flag_changes(states, scd, bridge_gaps=True).filter(is_start)
    return with_version(starts.withColumns(bounds), scd, last)


def with_version(intervals: DataFrame, scd: ScdSpec, version: int) -> DataFrame:
    """Select the dimension's interval columns and add the version."""
    return intervals.select(*scd.interval_columns, F.lit(version).alias(scd.period))


def open_records(dimension: DataFrame, scd: ScdSpec, version: int) -> DataFrame:
    """Return a version's current records: the intervals that end at ``version``."""
    return dimension.filter(
        (F.col(scd.period) == version) & (F.col(scd.end_col) == version)
    )


def closed_records(dimension: DataFrame, scd: ScdSpec, version: int) -> DataFrame:
    """Return a version's intervals that ended before it. Later periods never change them."""
    return dimension.filter(
        (F.col(scd.period) == version) & (F.col(scd.end_col) < version)
    )


def valid_records(dimension: DataFrame, scd: ScdSpec, version: int) -> DataFrame:
    """Return a version's intervals that satisfy ``start <= end <= version``."""
    in_range = F.col(scd.end_col).between(F.col(scd.start_col), version)
    return dimension.filter((F.col(scd.period) == version) & in_range)


def invalid_records(dimension: DataFrame, scd: ScdSpec, version: int) -> DataFrame:
    """Return the rows excluded by ``valid_records``.

    The ``reason`` column is either ``stale_version`` or ``bad_range``.
    """
    reason = (
        F.when(differs(F.col(scd.period), F.lit(version)), "stale_version")
        .when(F.col(scd.end_col).between(F.col(scd.start_col), version), None)
        .otherwise("bad_range")
    )
    return dimension.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def advance_scd2(
    dimension: DataFrame, states: DataFrame, scd: ScdSpec, period: int
) -> DataFrame:
    """Build version ``period`` incrementally from the previous version and this period's states.

    Open intervals are full outer joined to the incoming states on entity and state. A match
    extends the interval, an unmatched state opens a new one, and an unmatched interval keeps its
    end, which closes it. Closed intervals, the bulk of a mature dimension, are never shuffled.
    """
    existing = valid_records(dimension, scd, period - 1)
    open_intervals = open_records(existing, scd, period - 1).select(
        *scd.keys, _state(scd), scd.start_col, scd.end_col
    )
    incoming = states.filter(F.col(scd.period) == period).select(
        *scd.state_key, _state(scd)
    )
    merged = open_intervals.join(incoming, [*scd.keys, "_state"], "full").select(
        *scd.keys,
        "_state.*",
        F.coalesce(scd.start_col, scd.period).alias(scd.start_col),
        F.coalesce(scd.period, scd.end_col).alias(scd.end_col),
    )
    closed_intervals = closed_records(existing, scd, period - 1).select(
        *scd.interval_columns
    )
    return with_version(closed_intervals.unionByName(merged), scd, period)


def label_changes(
    dimension: DataFrame, states: DataFrame, scd: ScdSpec, period: int
) -> DataFrame:
    """Label the intervals that ``advance_scd2`` extends, closes or inserts by change type.

    An open interval's ``branch`` is ``unchanged`` (extended), ``changed_old`` or ``missing``
    (its entity has no incoming state). An inserted interval's is ``changed_new``, or ``new`` if
    its entity had no open interval.
    """
    open_intervals = open_records(
        valid_records(dimension, scd, period - 1), scd, period - 1
    )
    incoming = states.filter(F.col(scd.period) == period).withColumn(
        scd.start_col, F.lit(period)
    )
    columns = (*scd.interval_key, _state(scd))
    entity_window = Window.partitionBy(*scd.keys)
    is_open = F.col(scd.start_col) < period
    is_extended = is_open & (F.col("_state") == F.col("_arrived"))
    branch = (
        F.when(is_extended, "unchanged")
        .when(is_open & F.col("_arrived").isNull(), "missing")
        .when(is_open, "changed_old")
        .when(F.bool_or(is_extended).over(entity_window), None)
        .when(F.bool_or(is_open).over(entity_window), "changed_new")
        .otherwise("new")
    )
    end = F.when(F.col(BRANCH).isin("missing", "changed_old"), period - 1).otherwise(
        period
    )
    return (
        open_intervals.select(*columns)
        .unionByName(incoming.select(*columns))
        .withColumn(
            "_arrived", F.max(F.when(~is_open, F.col("_state"))).over(entity_window)
        )
        .withColumn(BRANCH, branch)
        .filter(F.col(BRANCH).isNotNull())
        .select(*scd.keys, "_state.*", scd.start_col, end.alias(scd.end_col), BRANCH)
    )


def extend_unchanged(changes: DataFrame) -> DataFrame:
    """Filter ``label_changes`` output to intervals extended by one period."""
    return _filter_branches(changes, "unchanged")


def split_changed(changes: DataFrame) -> DataFrame:
    """Filter ``label_changes`` output to intervals closed or opened by a state change."""
    return _filter_branches(changes, "changed_old", "changed_new")


def open_new(changes: DataFrame) -> DataFrame:
    """Filter ``label_changes`` output to new intervals for entities that had no open interval."""
    return _filter_branches(changes, "new")


def _filter_branches(changes: DataFrame, *branches: str) -> DataFrame:
    return changes.filter(F.col(BRANCH).isin(*branches)).drop(BRANCH)


def _state(scd: ScdSpec) -> Column:
    """Pack the tracked columns into a struct, whose fields compare with null-safe equality."""
    return F.struct(*scd.tracked).alias("_state")


def _entity_period_window(scd: ScdSpec) -> WindowSpec:
    return Window.partitionBy(*scd.keys).orderBy(scd.period)
