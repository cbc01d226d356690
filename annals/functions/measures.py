"""Tiers, ratios and totals of numeric measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from annals.specs import TierSpec


def assign_tier(value: Column, tier: TierSpec) -> Column:
    """Return the label of the first threshold exceeded, or the default (including for null)."""
    (top_threshold, top_label), *lower_tiers = tier.thresholds
    case_expr = F.when(value > top_threshold, top_label)
    for threshold, label in lower_tiers:
        case_expr = case_expr.when(value > threshold, label)
    return case_expr.otherwise(tier.default)


def percent_of(value: Column, base: Column, single_precision: bool = False) -> Column:
    """Compute ``value / base * 100``, dividing by 1 when the base is 0.

    ``single_precision`` first casts the quotient to a 32-bit float. This matches the precision of
    measures stored as floats and prevents floating-point noise from affecting rankings.
    """
    quotient = value / F.when(base == 0, 1).otherwise(base)
    if single_precision:
        quotient = quotient.cast("float").cast("double")
    return quotient * 100


def cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero, so sums are order-independent."""
    return F.round(amount * 100).cast("bigint")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for groups with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value.cast("double"))
