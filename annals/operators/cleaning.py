"""Deduplication of incoming rows by key, with tracking of duplicate and rejected rows.

Exact duplicates collapse into one row. If a key contains a null or has conflicting rows, all of
its rows are rejected instead of keeping an arbitrary one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.predicates import any_null, violates_domains
from annals.operators.constraints import CONFLICT, NULL_KEY, UNKNOWN_LABEL
from annals.operators.sieve import KEY_HASH, build_hash_filter, split_by_key_filter
from annals.operators.skew import find_hot_keys, lookup_join
from annals.specs import Domains

REASON_COL = "reason"
TIMES_DELIVERED_COL = "times_delivered"
N_ROWS_COL = "n_rows"
N_CHOSEN_COL = "n_chosen"


def clean_rows(
    rows: DataFrame, key: Sequence[str], domains: Domains | None = None
) -> DataFrame:
    """Return the valid rows, deduplicated by key. Requires one shuffle."""
    return get_accepted_rows(validate_keys(rows, key, domains))


def clean_sifted_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``clean_rows``, but compare only suspect rows. Use for inputs that are cheap to rescan."""
    valid_df, suspect_df = split_valid_and_suspect(
        rows, build_duplicate_key_filter(rows, key), key
    )
    return valid_df.unionByName(clean_rows(suspect_df, key))


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same id are identical.

    Batch duplicates are combined map-side before the shuffle. A stream keeps ids in state
    indefinitely, and the micro-batch size limits how many duplicates reach one task.
    """
    return rows.dropDuplicates([id_col]) if rows.isStreaming else rows.distinct()


def build_duplicate_key_filter(
    rows: DataFrame, key: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Build a hash filter for duplicate keys. Only key hashes are shuffled.

    If ``condition`` is given, the filter covers only matching rows, and the same pass counts them:
    the extra columns ``n_rows`` and ``n_chosen`` sum to the total and matching row counts.
    """
    key_hash = F.xxhash64(*key)
    row_count = F.col("count")
    if condition is None:
        return build_hash_filter(
            rows.groupBy(key_hash.alias(KEY_HASH)).count().filter(row_count > 1)
        )
    counts = rows.groupBy(F.when(condition, key_hash).alias("_hash")).count()
    return build_hash_filter(
        counts.withColumn(KEY_HASH, F.when(row_count > 1, F.col("_hash"))),
        F.sum(row_count).alias(N_ROWS_COL),
        F.sum(F.when(F.col("_hash").isNotNull(), row_count)).alias(N_CHOSEN_COL),
    )


def split_valid_and_suspect(
    rows: DataFrame,
    duplicate_filter: DataFrame,
    key: Sequence[str],
    domains: Domains | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those known to be valid and those that need ``validate_keys``.

    ``duplicate_filter`` is the output of ``build_duplicate_key_filter``.
    """
    return split_by_key_filter(
        rows,
        duplicate_filter,
        key,
        also=any_null(key) | violates_domains(domains or {}),
    )


def validate_keys(
    rows: DataFrame,
    key: Sequence[str],
    domains: Domains | None = None,
    previous_results: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key, with its delivery count and rejection ``reason``, if any.

    A key's rows are identical if and only if their min equals their max. Both are aggregated
    map-side, so even a key with billions of rows shuffles one row per task. ``previous_results``
    holds the validation results of earlier deliveries, which the new rows may invalidate.
    """
    value_cols = [name for name in rows.columns if name not in key]
    reason = (
        F.when(any_null(key), NULL_KEY)
        .when(F.col("_conflict"), CONFLICT)
        .when(violates_domains(domains or {}), UNKNOWN_LABEL)
    )
    has_previous_conflict = F.bool_or(F.col(REASON_COL).eqNullSafe(CONFLICT))
    return (
        _with_delivery_counts(rows, previous_results)
        .withColumn("_row", F.struct(*value_cols))
        # This is a sort-based aggregate, and a leading hash is cheaper to compare than strings.
        .groupBy(F.xxhash64(*key).alias("_hash"), *key)
        .agg(
            F.min("_row").alias("_least"),
            ((F.min("_row") != F.max("_row")) | has_previous_conflict).alias(
                "_conflict"
            ),
            F.sum(TIMES_DELIVERED_COL).alias(TIMES_DELIVERED_COL),
        )
        .select(*key, "_least.*", "_conflict", TIMES_DELIVERED_COL)
        .select(*rows.columns, TIMES_DELIVERED_COL, reason.alias(REASON_COL))
    )


def mark_valid(valid_df: DataFrame) -> DataFrame:
    """Add the ``validate_keys`` columns to valid rows from ``split_valid_and_suspect``. No shuffle."""
    return _with_delivery_counts(valid_df, None)


def get_accepted_rows(results: DataFrame) -> DataFrame:
    return results.filter(F.col(REASON_COL).isNull()).drop(
        TIMES_DELIVERED_COL, REASON_COL
    )


def get_rejected_rows(
    rows: DataFrame,
    results: DataFrame,
    key: Sequence[str],
    previous_results: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows of rejected keys, with their rejection reason and delivery count.

    If ``previous_results`` is given, previously accepted rows that are now rejected are included.
    """
    previously_accepted = (
        None
        if previous_results is None
        else previous_results.filter(F.col(REASON_COL).isNull())
    )
    candidates = _with_delivery_counts(rows, previously_accepted).drop(REASON_COL)
    rejected_keys = results.filter(F.col(REASON_COL).isNotNull()).select(
        *key, REASON_COL
    )
    hot_keys = find_hot_keys(
        results.filter(F.col(TIMES_DELIVERED_COL) > 1), key, F.col(TIMES_DELIVERED_COL)
    )
    return (
        lookup_join(candidates, rejected_keys, key, hot=hot_keys)
        .withColumn(
            REASON_COL, F.when(any_null(key), NULL_KEY).otherwise(F.col(REASON_COL))
        )
        .filter(F.col(REASON_COL).isNotNull())
        .groupBy(*rows.columns, REASON_COL)
        .agg(F.sum(TIMES_DELIVERED_COL).alias(TIMES_DELIVERED_COL))
    )


def _with_delivery_counts(
    rows: DataFrame, previous_results: DataFrame | None
) -> DataFrame:
    counted_df = rows.withColumns(
        {TIMES_DELIVERED_COL: F.lit(1), REASON_COL: F.lit(None).cast("string")}
    )
    return (
        counted_df
        if previous_results is None
        else counted_df.unionByName(previous_results)
    )
