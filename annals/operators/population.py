"""Population-level reports: state transitions, cohorts, headcounts and survival analysis.

Window functions here operate on either a single entity's periods or pre-aggregated counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.history import array_sum, history_length
from annals.functions.measures import assign_tier, total
from annals.functions.predicates import all_of, any_null
from annals.operators.intervals import expand_intervals
from annals.operators.scd2 import PREVIOUS_PERIOD, previous, with_previous_state
from annals.specs import CumulativeSpec, ScdSpec


def snapshot_sizes(snapshots: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Compute control totals for each snapshot.

    Counts all, active, new and top-tier entities, as well as history elements.
    """
    is_active = F.col(spec.active_col)
    return snapshots.groupBy(spec.snapshot_col).agg(
        F.count("*").alias("n_entities"),
        F.count_if(is_active).alias("n_active"),
        F.count_if(is_active & (history_length(spec) == 1)).alias("n_new"),
        F.count_if(F.col(spec.tier.column) == spec.tier.labels[0]).alias("n_top_tier"),
        F.sum(history_length(spec)).alias("n_history_elements"),
    )


def growth_accounting(snapshots: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Count new, retained, retired, returned and still-retired entities per period.

    The status is ``unknown`` after a gap in an entity's snapshots or when an active flag is null.
    """
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.snapshot_col)
    previous_period = F.lag(spec.snapshot_col).over(entity_window)
    was_active = F.lag(spec.active_col).over(entity_window)
    is_active = F.col(spec.active_col)
    status = (
        F.when(previous_period.isNull(), "new")
        .when(previous_period + 1 < F.col(spec.snapshot_col), "unknown")
        .when(was_active & is_active, "retained")
        .when(was_active & ~is_active, "retired")
        .when(~was_active & is_active, "returned")
        .when(~was_active & ~is_active, "stayed_retired")
        .otherwise("unknown")
    )
    statuses = snapshots.select(spec.snapshot_col, status.alias("status"))
    return statuses.groupBy(spec.snapshot_col, "status").agg(
        F.count("*").alias("n_entities")
    )


def cohort_retention(snapshots: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Compute each cohort's retention rate by number of periods since its first snapshot."""
    cohort_period = F.min(spec.snapshot_col).over(Window.partitionBy(*spec.keys))
    initial_size = F.when(F.col("periods_since") == 0, F.col("_rows"))
    return (
        snapshots.withColumn("cohort", cohort_period)
        .groupBy(
            "cohort",
            (F.col(spec.snapshot_col) - F.col("cohort")).alias("periods_since"),
        )
        .agg(F.count("*").alias("_rows"), F.count_if(spec.active_col).alias("n_active"))
        .withColumn(
            "cohort_size", F.max(initial_size).over(Window.partitionBy("cohort"))
        )
        .select("cohort", "periods_since", "cohort_size", "n_active")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def transitions(states: DataFrame, scd: ScdSpec) -> DataFrame:
    """Count state transitions between consecutive periods, including self-transitions.

    Transitions with a null tracked value on either side are excluded.
    """
    origin = [previous(name) for name in scd.tracked]
    return (
        with_previous_state(states, scd)
        .filter(_is_consecutive_period(scd) & ~any_null((*origin, *scd.tracked)))
        .groupBy(*origin, *scd.tracked)
        .agg(F.count("*").alias("n_moves"))
        .withColumn(
            "share",
            F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy(*origin)),
        )
    )


def forecast_state_distribution(
    states: DataFrame,
    scd: ScdSpec,
    state_space: Sequence[tuple],
    as_of: int,
    horizon: int,
) -> DataFrame:
    """Forecast entity counts over ``state_space`` with a Markov chain starting at ``as_of``.

    Transition probabilities are the observed frequencies; a state with no outgoing transitions
    is absorbing. The data is aggregated in one pass, then the chain is iterated in a single row.
    """
    n_states = len(state_space)

    def state_index(columns: Sequence[str]) -> Column:
        matches = (
            all_of(F.col(c) == v for c, v in zip(columns, state))
            for state in state_space
        )
        return F.coalesce(*(F.when(match, i) for i, match in enumerate(matches)))

    def map_states(func: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n_states - 1)), func)

    def sum_counts(field: str, predicate: Callable[[Column], Column]) -> Column:
        return array_sum(F.filter("_counts", predicate)[field], "double")

    def transition_prob(origin: Column, target: Column) -> Column:
        count = sum_counts(
            "moves", lambda row: (row.origin == origin) & (row.target == target)
        )
        origin_total = sum_counts("moves", lambda row: row.origin == origin)
        return F.coalesce(
            F.try_divide(count, origin_total), (origin == target).cast("double")
        )

    def append_next_step(acc: Column, _: Column) -> Column:
        def expected_count(probs: Column) -> Column:
            flows = F.zip_with(
                F.element_at(acc, -1), probs, lambda count, prob: count * prob
            )
            return array_sum(flows, "double")

        return F.array_append(acc, F.transform("_inflows", expected_count))

    inflow_probs = map_states(
        lambda target: map_states(lambda origin: transition_prob(origin, target))
    )
    initial = map_states(
        lambda state: sum_counts("present", lambda row: row.target == state)
    )
    distributions = F.aggregate(
        F.array_repeat(F.lit(0), horizon), F.array(initial), append_next_step
    )
    labels = (
        F.get(F.lit(list(values)), F.col("_state")).alias(name)
        for name, values in zip(scd.tracked, zip(*state_space))
    )
    origin = F.when(
        _is_consecutive_period(scd),
        state_index([previous(name) for name in scd.tracked]),
    )
    return (
        with_previous_state(states, scd, as_of)
        .groupBy(origin.alias("origin"), state_index(scd.tracked).alias("target"))
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col(scd.period) == as_of).alias("present"),
        )
        .filter(F.col("target").isNotNull())
        .agg(
            F.collect_list(F.struct("origin", "target", "moves", "present")).alias(
                "_counts"
            )
        )
        # The explode prevents Spark from recomputing the transition matrix at every step.
        .select("_counts", F.explode(F.array(inflow_probs)).alias("_inflows"))
        .select(F.posexplode(distributions).alias("_step", "_mix"))
        .filter(F.col("_step") > 0)
        .select("_step", F.posexplode("_mix").alias("_state", "expected"))
        .select((as_of + F.col("_step")).alias(scd.period), *labels, "expected")
    )


def headcount(intervals: DataFrame, scd: ScdSpec, first: int, last: int) -> DataFrame:
    """Compute the entity count, new entrants and mean tenure for each period and state."""
    tenure = F.col(scd.period).cast("bigint") - F.col(scd.start_col) + 1
    return (
        expand_intervals(intervals, scd, first, last)
        .groupBy(scd.period, *scd.tracked)
        .agg(
            F.count("*").alias("n_entities"),
            F.count_if(tenure == 1).alias("n_entered"),
            F.avg(tenure).alias("mean_stay"),
        )
    )


def snapshot_cube(
    snapshots: DataFrame, spec: CumulativeSpec, by: Sequence[str]
) -> DataFrame:
    """Cube snapshots over the period and ``by``, flagging grouping columns with ``by_<column>``.

    Each entity has one row per period, so the distinct count within a period is the row count.
    Only grouping sets without the period need a distinct count, which runs on per-entity
    aggregates. Both branches pre-aggregate before the cube expands the rows.
    """
    partial_aggs = (
        F.count("*").alias("_rows"),
        F.count_if(spec.active_col).alias("_active"),
        F.sum(spec.idle_col).alias("_idle"),
        F.count(spec.idle_col).alias("_idle_known"),
    )

    def build_final_aggs(n_entities: Column) -> list[Column]:
        return [
            *((F.grouping(name) == 0).alias(f"by_{name}") for name in by),
            F.sum("_rows").alias("n_rows"),
            F.sum("_active").alias("n_active"),
            n_entities.alias("n_entities"),
            F.try_divide(F.sum("_idle"), F.sum("_idle_known")).alias("mean_idle"),
        ]

    period = spec.snapshot_col
    by_period = f"by_{spec.snapshot_col}"
    per_period = (
        snapshots.groupBy(period, *by)
        .agg(*partial_aggs)
        .cube(period, *by)
        .agg(
            (F.grouping(period) == 0).alias(by_period),
            *build_final_aggs(F.sum("_rows")),
        )
        .filter(by_period)
    )
    overall = (
        snapshots.groupBy(*spec.keys, *by)
        .agg(*partial_aggs)
        .cube(*by)
        .agg(*build_final_aggs(F.count_distinct(*spec.keys)))
        .withColumn(by_period, F.lit(False))
    )
    flags = [f"by_{name}" for name in (period, *by)]
    cube = per_period.unionByName(overall, allowMissingColumns=True)
    return cube.select(
        *flags, period, *by, "n_rows", "n_active", "n_entities", "mean_idle"
    )


def comebacks(facts: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Return facts that follow a gap in periods, with the tier and measure before and after it."""
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    before_col, after_col = (
        f"{spec.tier.measure}_{suffix}" for suffix in ("before", "after")
    )
    gaps = facts.select(
        *spec.fact_key,
        (F.col(spec.period) - F.lag(spec.period).over(entity_window) - 1).alias(
            "periods_away"
        ),
        F.lag(spec.tier.measure).over(entity_window).alias(before_col),
        F.col(spec.tier.measure).alias(after_col),
    )
    return gaps.filter(F.col("periods_away") > 0).withColumns(
        {
            "tier_before": assign_tier(F.col(before_col), spec.tier),
            "tier_after": assign_tier(F.col(after_col), spec.tier),
            "comeback_no": F.row_number().over(entity_window),
        }
    )


def survival_curves(
    facts: DataFrame, spec: CumulativeSpec, first: int, last: int
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves, stratified by initial tier.

    Entities with a fact in ``last`` are right-censored. Entities with a fact in ``first`` are
    excluded because they may have started earlier.
    """
    start = F.min(spec.period)
    end = F.max(spec.period)
    duration_counts = (
        facts.filter(F.col(spec.period).between(first, last))
        .groupBy(*spec.keys)
        .agg(
            assign_tier(F.min_by(spec.tier.measure, spec.period), spec.tier).alias(
                "first_tier"
            ),
            start.alias("_start"),
            (end - start + 1).alias("_length"),
            (end < last).alias("_ended"),
        )
        .filter(F.col("_start") > first)
        .groupBy("first_tier", "_length")
        .agg(F.count("*").alias("_all"), F.count_if("_ended").alias("_ended"))
    )
    ended_at_age = F.when(F.col("age") == F.col("_length"), F.col("_ended"))
    conditional_survival = 1 - F.col("n_ended") / F.col("n_at_risk")
    age_window = Window.partitionBy("first_tier").orderBy("age")
    return (
        duration_counts.withColumn("age", F.explode(F.sequence(F.lit(1), "_length")))
        .groupBy("first_tier", "age")
        .agg(F.sum("_all").alias("n_at_risk"), total(ended_at_age).alias("n_ended"))
        .withColumn("survival", F.product(conditional_survival).over(age_window))
    )


def _is_consecutive_period(scd: ScdSpec) -> Column:
    return F.col(PREVIOUS_PERIOD) + 1 == F.col(scd.period)
