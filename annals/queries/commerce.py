"""The core operators applied to commerce data: yearly customer tiers and daily buyer snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.history import (
    array_sum,
    history_values,
    latest_value,
    format_periods,
)
from annals.functions.measures import cents, total
from annals.operators.cumulative import backfill
from annals.operators.scd2 import scd2_from_facts
from annals.queries.inputs import read
from annals.specs import CumulativeSpec, ScdSpec, TierSpec

YEARLY_SPEND = TierSpec(
    measure="spend_cents",
    thresholds=((65_000_000, "star"), (40_000_000, "good"), (25_000_000, "average")),
    default="bad",
)
CUSTOMERS = CumulativeSpec(
    keys=("custkey",),
    period="year",
    measures=("spend_cents",),
    snapshot_col="current_year",
    tier=YEARLY_SPEND,
    active_col="isactive",
)

DAILY_SPEND = TierSpec(
    measure="cents",
    thresholds=((8_000, "star"), (4_000, "good"), (2_000, "average")),
    default="bad",
)
BUYERS = CumulativeSpec(
    keys=("user_id",),
    period="day",
    measures=("n_events", "cents"),
    snapshot_col="current_day",
    tier=DAILY_SPEND,
    idle_col="idle_days",
    active_col="isactive",
)


def customer_tier_history(
    spark: SparkSession,
    data_dir: str,
    spec: CumulativeSpec = CUSTOMERS,
    first_year: int = 1995,
    last_year: int = 2001,
) -> DataFrame:
    """Build a yearly SCD Type 2 history of each customer's spending tier and active flag."""
    (key_col,), (spend_col,) = spec.keys, spec.measures
    customers = read(spark, data_dir, "customer").select(
        F.col("c_custkey").alias(key_col)
    )
    # Aggregate before the join to reduce orders to one row per customer and year.
    facts = (
        read(spark, data_dir, "orders")
        .groupBy(
            F.col("o_custkey").alias(key_col), F.year("o_orderdate").alias(spec.period)
        )
        .agg(total(cents(F.col("o_totalprice"))).alias(spend_col))
        .join(customers, key_col)
    )
    tracked_cols = (spec.tier.column, spec.active_col)
    validity_cols = (f"start_{spec.period}", f"end_{spec.period}")
    scd = ScdSpec(spec.keys, tracked_cols, spec.snapshot_col, *validity_cols)
    return scd2_from_facts(facts, spec, scd, first_year, last_year)


def user_day_snapshots(
    spark: SparkSession,
    data_dir: str,
    spec: CumulativeSpec = BUYERS,
    first_day: date = date(2024, 1, 1),
    num_days: int = 30,
) -> DataFrame:
    """Build daily cumulative snapshots for users with at least one purchase."""
    (key_col,), (count_col, spend_col) = spec.keys, spec.measures
    day_number = F.datediff(F.col("ts").cast("date"), F.lit(first_day.isoformat())) + 1
    facts = (
        read(spark, data_dir, "events")
        .filter((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias(key_col), day_number.alias(spec.period))
        .agg(
            F.count("*").alias(count_col), total(cents(F.col("value"))).alias(spend_col)
        )
    )
    return backfill(facts, spec, 1, num_days).select(
        *spec.snapshot_key,
        format_periods(spec).alias("history_days"),
        array_sum(history_values(spec, count_col)).alias("total_events"),
        array_sum(history_values(spec, spend_col)).alias("total_cents"),
        latest_value(spec, spend_col).alias("latest_cents"),
        spec.tier.column,
        spec.idle_col,
        spec.active_col,
    )
