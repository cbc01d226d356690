"""Primary key and enum constraints, validated in Spark because Parquet cannot enforce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.predicates import any_null, violates_domains
from annals.operators.sieve import KEY_HASH, build_hash_filter, split_by_key_filter
from annals.specs import Domains

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
EXACT_DUPLICATE = "exact_copy"
CONFLICT = "conflict"
UNKNOWN_LABEL = "unknown_label"


class ConstraintError(ValueError):
    """Raised when rows violate a constraint, identified by ``rule``."""

    def __init__(self, rule: str, detail: str) -> None:
        super().__init__(f"{rule}: {detail}")
        self.rule = rule


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``n_rows``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with total and distinct row counts.

    ``reason`` distinguishes null keys, exact duplicates and conflicting rows.
    """
    reason = (
        F.when(any_null(key), NULL_KEY)
        .when(F.col("n_variants") > 1, CONFLICT)
        .when(F.col("n_rows") > 1, EXACT_DUPLICATE)
    )
    return (
        count_row_occurrences(df)
        .groupBy(*key)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_variants"))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return rows where ``column`` is non-null and does not exactly match an allowed value."""
    return df.filter(violates_domains({column: allowed_values}))


def enforce_constraints(
    df: DataFrame, key: Sequence[str], domains: Domains, within: str | None = None
) -> None:
    """Raise ``ConstraintError`` for a null key, a duplicate key or an unknown label.

    If ``within`` is given, keys only need to be unique per value of that column. A single job
    checks all constraints, reading only the required columns and shuffling only key hashes. Keys
    with a flagged hash are then compared exactly.
    """
    if not key and not domains:
        return
    unique_cols = list(key) if within in (None, *key) else [*key, within]
    if key:
        weight = F.when(any_null(key) | violates_domains(domains), 2).otherwise(1)
        hash_counts = df.groupBy(F.xxhash64(*unique_cols).alias(KEY_HASH)).agg(
            F.sum(weight).alias("_n")
        )
        suspect_hashes = hash_counts.filter(F.col("_n") > 1)
        if not suspect_hashes.count():
            return
        _, df = split_by_key_filter(df, build_hash_filter(suspect_hashes), unique_cols)
    rule = (
        F.when(any_null(key), NULL_KEY)
        .when(F.lit(bool(key)) & (F.count("*") > 1), DUPLICATE_KEY)
        .when(F.bool_or(violates_domains(domains)), UNKNOWN_LABEL)
    )
    violations = (
        df.groupBy(*unique_cols)
        .agg(rule.alias("_rule"))
        .filter(F.col("_rule").isNotNull())
    )
    first_violation = violations.orderBy("_rule", *unique_cols).first()
    if first_violation:
        *key_values, rule_name = first_violation
        allowed_hint = (
            f", allowed are {dict(domains)}" if rule_name == UNKNOWN_LABEL else ""
        )
        raise ConstraintError(
            rule_name, f"at {dict(zip(unique_cols, key_values))}{allowed_hint}"
        )
