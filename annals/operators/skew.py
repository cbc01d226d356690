"""Salted joins for skewed data, where a few keys, such as a placeholder name, hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLICE = 2_000
MAX_SLICES = 50_000
MAX_HOT_KEYS = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, size_factor: int = 1) -> bool:
    """Whether so many ``times`` the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_factor * estimated_bytes(df) <= threshold


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Find hot keys and the number of salt buckets for each. Rows count as ``weight``, default 1.

    The result has at most ``MAX_HOT_KEYS`` rows of two numbers, so it is always safe to
    broadcast, and any omitted key holds a negligible share of the rows. Keys are returned as
    hashes; a collision only causes a non-skewed key to be salted along with a hot one.
    """
    key_size = F.sum(F.lit(1) if weight is None else weight)
    n_buckets = F.least(F.ceil(F.col("_size") / ROWS_PER_SLICE), F.lit(MAX_SLICES))
    return (
        rows.groupBy(F.xxhash64(*on).alias("_key_hash"))
        .agg(key_size.alias("_size"))
        .filter(F.col("_size") > ROWS_PER_SLICE)
        .orderBy(F.desc("_size"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", n_buckets.alias("_slices"))
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key.

    A small enough lookup table is broadcast, which avoids shuffling ``rows``. Otherwise, hot keys
    are salted and only their lookup rows are replicated across the salt buckets. Pass the output
    of ``find_hot_keys`` as ``hot`` when key sizes are already known. A row's salt is derived from
    its partition ID and its ``spread`` columns (all columns by default).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated table rows")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    hot_keys = F.broadcast(find_hot_keys(rows, on) if hot is None else hot)
    is_hot = F.xxhash64(*on) == F.col("_key_hash")
    # The partition ID spreads duplicate rows across buckets and, unlike a random salt, is stable
    # across task retries.
    salt_cols = rows.columns if spread is None else spread
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_cols), F.col("_slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    # Align the join key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return df.join(hot_keys, is_hot, "left").select(
            *df.columns, salt_expr.alias("_salt")
        )

    left = add_salt(rows, F.coalesce(salt, F.lit(0)))
    right = add_salt(lookup, all_salts)
    return left.join(right, [*on, "_salt"], how).drop("_salt")
