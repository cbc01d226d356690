"""Build cumulative snapshots that hold each entity's state and history as of each period.

Facts are sparse and snapshots are dense: once seen, an entity has a row in every later period.
Except where noted, facts must have one row per entity and period (see ``cleaning``), so the
row count per entity is bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.history import derive_state_columns, coalesce_to_empty_array
from annals.functions.measures import assign_tier
from annals.operators.skew import lookup_join
from annals.specs import CumulativeSpec

FACT_PREFIX = "t_"
SNAPSHOT_PREFIX = "y_"


def period_range(facts: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Return a single row with the first and last period available for a build."""
    return facts.agg(
        F.min(spec.period).alias(f"first_{spec.period}"),
        F.max(spec.period).alias(f"last_{spec.period}"),
    )


def align_periods(
    snapshots: DataFrame, facts: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Full outer join a period's facts (``t_`` columns) to the previous snapshot (``y_``).

    Snapshot columns are null for new entities, and fact columns are null for inactive ones.
    """
    current_facts, previous_snapshot = _prepare_join_sides(
        snapshots, facts, spec, period
    )
    return current_facts.join(previous_snapshot, list(spec.keys), "full").drop(
        *spec.keys
    )


def align_raw_facts(
    snapshots: DataFrame, raw_facts: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Align periods like ``align_periods``, for raw facts with arbitrarily skewed keys.

    A full outer join cannot be split on a hot key, so a separate anti join finds inactive entities.
    """
    current_facts, previous_snapshot = _prepare_join_sides(
        snapshots, raw_facts, spec, period
    )
    inactive = previous_snapshot.join(
        current_facts.select(*spec.keys).distinct(), list(spec.keys), "left_anti"
    )
    aligned = lookup_join(current_facts, previous_snapshot, spec.keys).unionByName(
        inactive, allowMissingColumns=True
    )
    return aligned.drop(*spec.keys)


def coalesce_attributes(spec: CumulativeSpec) -> list[Column]:
    """Return an aligned row's keys and attributes, preferring non-null values from the fact."""
    names = (*spec.keys, *spec.attributes)
    return [F.coalesce(_arrived(name), _stored(name)).alias(name) for name in names]


def active_flag(spec: CumulativeSpec) -> Column:
    """Return whether an aligned row has a fact, regardless of its measures. Never null."""
    return _arrived(spec.period).isNotNull()


def append_history(spec: CumulativeSpec) -> Column:
    """Return an aligned row's history, with the current fact appended if the entity is active."""
    element = F.struct(*(_arrived(name).alias(name) for name in spec.element_fields))
    history = _stored(spec.history_col)
    extended = F.concat(coalesce_to_empty_array(history), F.array(element))
    return F.when(active_flag(spec), extended).otherwise(history)


def derive_tier(spec: CumulativeSpec) -> Column:
    """Return the tier of an aligned row. Inactive entities keep their previous tier."""
    new_tier = assign_tier(_arrived(spec.tier.measure), spec.tier)
    return F.when(active_flag(spec), new_tier).otherwise(_stored(spec.tier.column))


def idle_periods(spec: CumulativeSpec) -> Column:
    """Return the number of consecutive periods an aligned row's entity has been inactive."""
    return F.when(active_flag(spec), 0).otherwise(_stored(spec.idle_col) + 1)


def advance_period(spec: CumulativeSpec) -> Column:
    """Return an aligned row's snapshot period, derived from whichever join side is present."""
    return F.coalesce(_arrived(spec.period), _stored(spec.snapshot_col) + 1)


def cumulate(
    snapshots: DataFrame, facts: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from the previous snapshot and that period's facts.

    Without a previous snapshot every entity is new, so this also handles the initial load.
    """
    state_columns = [
        append_history(spec).alias(spec.history_col),
        advance_period(spec).alias(spec.snapshot_col),
    ]
    if spec.tier:
        state_columns.append(derive_tier(spec).alias(spec.tier.column))
    if spec.idle_col:
        state_columns.append(idle_periods(spec).alias(spec.idle_col))
    if spec.active_col:
        state_columns.append(active_flag(spec).alias(spec.active_col))
    aligned = align_periods(snapshots, facts, spec, period)
    return aligned.select(*coalesce_attributes(spec), *state_columns).select(
        *spec.snapshot_columns
    )


def backfill(
    facts: DataFrame,
    spec: CumulativeSpec,
    first: int,
    last: int,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Build all snapshots from ``first`` to ``last``, equivalent to repeated ``cumulate`` calls.

    A snapshot row depends only on the entity's own history, so one shuffle of the facts replaces
    a join per period: the state is computed at each fact, then forward-filled until the
    entity's next fact. The build resumes from the snapshot before ``first`` if ``snapshots``
    contains one. Facts outside the range are ignored.
    """
    periods = F.sequence(F.greatest(spec.period, F.lit(first)), "_until")
    states = _build_state_intervals(facts, spec, first, last, snapshots).filter(
        F.col("_until") >= first
    )
    return _states_to_snapshots(states, spec, F.explode(periods))


def snapshot_as_of(
    facts: DataFrame, spec: CumulativeSpec, first: int, last: int
) -> DataFrame:
    """Build the final snapshot of a backfill without generating the earlier ones."""
    states = _build_state_intervals(facts, spec, first, last, None).filter(
        F.col("_until") == last
    )
    return _states_to_snapshots(states, spec, F.col("_until"))


def build_change_points(
    facts: DataFrame, spec: CumulativeSpec, first: int, last: int
) -> DataFrame:
    """Build only the backfill rows where an entity is active or has just become idle."""
    periods = F.sequence(spec.period, F.least(F.col(spec.period) + 1, "_until"))
    return _states_to_snapshots(
        _build_state_intervals(facts, spec, first, last, None), spec, F.explode(periods)
    )


def derive_state(snapshots: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Add or recompute the tier, idle count and active flag from each row's own history."""
    return snapshots.withColumns(derive_state_columns(spec)).select(
        *spec.snapshot_columns
    )


def _prepare_join_sides(
    snapshots: DataFrame, facts: DataFrame, spec: CumulativeSpec, period: int
) -> tuple[DataFrame, DataFrame]:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *spec.keys, *(F.col(name).alias(prefix + name) for name in df.columns)
        )

    return (
        prefix_columns(facts.filter(F.col(spec.period) == period), FACT_PREFIX),
        prefix_columns(
            snapshots.filter(F.col(spec.snapshot_col) == period - 1), SNAPSHOT_PREFIX
        ),
    )


def _arrived(name: str) -> Column:
    return F.col(FACT_PREFIX + name)


def _stored(name: str) -> Column:
    return F.col(SNAPSHOT_PREFIX + name)


def _build_state_intervals(
    facts: DataFrame,
    spec: CumulativeSpec,
    first: int,
    last: int,
    snapshots: DataFrame | None,
) -> DataFrame:
    """Compute each entity's state after every event, valid through the period in ``_until``.

    An event is either a fact or the stored snapshot row that the build resumes from.
    """
    tier = spec.tier
    events = facts.filter(F.col(spec.period).between(first, last)).select(
        *spec.fact_key,
        *spec.attributes,
        F.struct(*spec.element_fields).alias("_element"),
        F.lit(0).alias("_idle"),
        *([assign_tier(F.col(tier.measure), tier).alias(tier.column)] if tier else []),
    )
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history = F.collect_list("_element").over(running_window)
    if snapshots is not None:
        seed_rows = snapshots.filter(F.col(spec.snapshot_col) == first - 1).select(
            *spec.keys,
            F.col(spec.snapshot_col).alias(spec.period),
            *spec.attributes,
            F.col(spec.history_col).alias("_stored"),
            (F.col(spec.idle_col) if spec.idle_col else F.lit(0)).alias("_idle"),
            *([tier.column] if tier else []),
        )
        events = events.unionByName(seed_rows, allowMissingColumns=True)
        extended = F.concat(
            coalesce_to_empty_array(F.first("_stored").over(running_window)), history
        )
        history = F.when(F.col(spec.period) < first, F.col("_stored")).otherwise(
            extended
        )
    return events.withColumns(
        {
            **{
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in spec.attributes
            },
            spec.history_col: history,
            "_until": F.lead(spec.period, default=last + 1).over(entity_window) - 1,
        }
    )


def _states_to_snapshots(
    states: DataFrame, spec: CumulativeSpec, period: Column
) -> DataFrame:
    snapshots = states.withColumn(spec.snapshot_col, period)
    periods_since_event = F.col(spec.snapshot_col) - F.col(spec.period)
    if spec.idle_col:
        snapshots = snapshots.withColumn(
            spec.idle_col, (F.col("_idle") + periods_since_event).cast("int")
        )
    if spec.active_col:
        snapshots = snapshots.withColumn(spec.active_col, periods_since_event == 0)
    return snapshots.select(*spec.snapshot_columns)
