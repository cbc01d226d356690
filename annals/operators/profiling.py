"""Pre- and post-load data profiling: input quality, spelling variants, skew and sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.measures import total
from annals.functions.predicates import any_null, differs, differs_from_previous
from annals.functions.text import fold_name
from annals.operators.constraints import count_row_occurrences
from annals.specs import CumulativeSpec, ScdSpec

# A sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def load_profile(
    facts: DataFrame, spec: CumulativeSpec, first: int, last: int, measure: str
) -> DataFrame:
    """Count duplicate, null-key, conflicting and usable rows in the raw facts for each period."""
    has_null_key = any_null(spec.fact_key)
    is_usable = ~has_null_key & (F.col("_variants") == 1)
    return (
        count_row_occurrences(facts)
        .groupBy(*spec.fact_key)
        .agg(
            F.sum("n_rows").alias("_rows"),
            F.count("*").alias("_variants"),
            F.count(measure).alias("_measured"),
        )
        .withColumn(
            "in_range", F.col(spec.period).between(first, last).eqNullSafe(True)
        )
        .groupBy(spec.period, "in_range")
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.count_if(~any_null(spec.keys)).alias("n_entities"),
            F.sum(F.col("_rows") - F.col("_variants")).alias("n_copies"),
            total(F.when(has_null_key, F.col("_variants"))).alias("n_keyless"),
            total(F.when(~has_null_key & ~is_usable, F.col("_variants"))).alias(
                "n_conflicting"
            ),
            F.count_if(is_usable).alias("n_usable"),
            F.count_if(is_usable & (F.col("_measured") == 0)).alias(
                f"n_null_{measure}"
            ),
        )
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find spellings that differ only in case, whitespace or Unicode normalization form.

    Each is returned with its row count and the most frequent spelling in its group. Rows are
    aggregated first, so only distinct spellings are normalized and compared.
    """
    frequency_window = Window.partitionBy("folded_name").orderBy(
        F.desc("n_rows"), column
    )
    frame = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        count_row_occurrences(df.select(column).dropna())
        .select(column, fold_name(F.col(column)).alias("folded_name"), "n_rows")
        .withColumns(
            {
                "usual_name": F.first(column).over(frame),
                "_size": F.count("*").over(frame),
            }
        )
        .filter(F.col("_size") > 1)
        .drop("_size")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find and count values that make up at least ``min_support`` of a column's non-null values.

    The first pass finds candidates with no false negatives, using ``2 / min_support`` counters
    per task. The second pass counts the candidates exactly. Memory, shuffle and broadcast sizes
    are therefore bounded in terms of ``min_support``, regardless of cardinality.
    """

    def find_candidates(name: str) -> DataFrame:
        values = df.select(F.col(name).cast("string").alias("value")).dropna()
        frequent_items = values.freqItems(["value"], min_support / 2)
        candidate = F.explode("value_freqItems").alias("_hit")
        return frequent_items.select(F.lit(name).alias("_column"), candidate)

    candidates = reduce(DataFrame.unionByName, map(find_candidates, columns))
    string_values = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted = string_values.unpivot(
        [], list(columns), "column_name", "_value"
    ).dropna()
    is_candidate = (F.col("column_name") == F.col("_column")) & (
        F.col("_value") == F.col("_hit")
    )
    return (
        unpivoted.join(F.broadcast(candidates), is_candidate, "left")
        .groupBy("column_name", F.col("_hit").alias("key_value"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("_all", F.sum("n_rows").over(Window.partitionBy("column_name")))
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("n_rows") / F.col("_all") >= min_support)
        )
        .drop("_all")
    )


def quantiles_by(
    df: DataFrame, group_col: str, measure: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of a measure per group, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(measure, fractions, QUANTILE_ACCURACY)
    percentile = F.get(F.lit(list(percentiles)), F.col("_at")).alias("percentile")
    return (
        df.filter(F.col(measure).isNotNull())
        .groupBy(group_col)
        .agg(F.count("*").alias("n_values"), estimates.alias("_estimates"))
        .select(group_col, "n_values", F.posexplode("_estimates").alias("_at", measure))
        .select(group_col, percentile, "n_values", measure)
    )


def entity_sketches(
    facts: DataFrame, spec: CumulativeSpec, group_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the entities in each group and period."""
    # Hash the key to support composite keys and empty strings, which the sketch would skip.
    sketch = F.hll_sketch_agg(F.xxhash64(*spec.keys), SKETCH_PRECISION)
    valid_facts = facts.filter(~any_null((*spec.fact_key, group_col)))
    return valid_facts.groupBy(group_col, spec.period).agg(sketch.alias("sketch"))


def estimate_cumulative_entities(
    sketches: DataFrame, group_col: str, period_col: str
) -> DataFrame:
    """Estimate per-period and cumulative distinct entities from ``entity_sketches`` output."""
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy(group_col).orderBy(period_col)
    )
    return sketches.select(
        group_col,
        period_col,
        F.hll_sketch_estimate("sketch").alias("in_period"),
        F.hll_sketch_estimate(cumulative).alias("to_date"),
    )


def sample_entities(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction of entities deterministically by key and seed, keeping all their rows."""
    normalized_hash = F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5
    return df.filter(normalized_hash < fraction)


def interval_compression(
    states: DataFrame,
    scd: ScdSpec,
    as_of: int,
    column_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Measure how much SCD Type 2 would compress the states for each set of tracked columns.

    All column sets share one shuffle and one sort, and no dimension is built.
    """
    entity_window = Window.partitionBy(*scd.keys).orderBy(scd.period)
    period = F.col(scd.period)
    follows_gap = differs(F.lag(period).over(entity_window) + 1, period)

    def run_age(tracked: Sequence[str]) -> Column:
        start = F.when(
            follows_gap | differs_from_previous(tracked, entity_window), period
        )
        return (period - F.max(start).over(entity_window) + 1).cast("int")

    def summarize_runs(label: str, age: Column) -> Column:
        n_rows = F.count("*")
        n_intervals = F.count_if(age == 1)
        return F.struct(
            F.lit(label).alias("tracked"),
            n_rows.alias("n_rows"),
            n_intervals.alias("n_intervals"),
            (n_intervals - F.count_if(age == 2)).alias("n_single"),
            F.max(age).alias("longest"),
            F.try_divide(n_rows, n_intervals).alias("rows_per_interval"),
        )

    ages = states.filter(period <= as_of).select(
        *(
            run_age(tracked).alias(f"_age_{i}")
            for i, tracked in enumerate(column_sets.values())
        )
    )
    summaries = [
        summarize_runs(label, F.col(age))
        for label, age in zip(column_sets, ages.columns)
    ]
    return ages.agg(F.array(*summaries).alias("_summaries")).select(
        F.inline("_summaries")
    )
