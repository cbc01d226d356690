"""Bloom filter pruning to avoid shuffling rows whose keys cannot match.

The filter is stored as a table of 64-bit words. Its size is bounded, so it can be broadcast
regardless of the number of keys. It has no false negatives, but the false positive rate grows as
it fills up, so candidate rows still need an exact join or comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.operators.skew import fits_broadcast

KEY_HASH = "_key_hash"

# The false positive rate is below 2% with three million keys.
SIEVE_WORDS = 2**19
BITS_PER_KEY = 4
# Repeated or sorted keys can be this many times larger in memory than in Parquet.
KEY_INFLATION = 32


def build_hash_filter(hashes: DataFrame, *aggs: Column) -> DataFrame:
    """Build a Bloom filter from the ``xxhash64`` values in the ``_key_hash`` column.

    ``aggs`` are additional aggregates to compute per word. A null hash matches nothing.
    """
    return hashes.groupBy(_word().alias("_word")).agg(
        F.bit_or(_bits()).alias("_bits"), *aggs
    )


def build_key_filter(
    keys: DataFrame, on: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Build a Bloom filter from the ``on`` columns, cast to their types in ``like`` if given."""
    schema = (keys if like is None else like).schema
    cast_keys = (F.col(name).try_cast(schema[name].dataType) for name in on)
    return build_hash_filter(keys.select(F.xxhash64(*cast_keys).alias(KEY_HASH)))


def split_by_key_filter(
    df: DataFrame,
    bloom_filter: DataFrame,
    on: Sequence[str],
    also: Column | None = None,
    unless: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(unmatched, candidates)`` using a Bloom filter.

    Rows that satisfy ``also`` are candidates too. Rows that satisfy ``unless`` are always
    returned as unmatched.
    """
    hashed = df.withColumn(KEY_HASH, F.xxhash64(*on))
    joined = hashed.join(F.broadcast(bloom_filter), _word() == F.col("_word"), "left")
    may_match = F.coalesce(
        _bits().bitwiseAND(F.bitwise_not("_bits")) == 0, F.lit(False)
    )
    if also is not None:
        may_match |= also
    if unless is not None:
        may_match &= ~unless
    temp_cols = (KEY_HASH, "_word", "_bits")
    return joined.filter(~may_match).drop(*temp_cols), joined.filter(may_match).drop(
        *temp_cols
    )


def filtered_semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join to ``keys``, using a broadcast or a Bloom filter to minimize the shuffle."""
    if can_broadcast_keys(keys):
        return df.join(F.broadcast(keys), list(on), "left_semi")
    _, candidates = split_by_key_filter(df, build_key_filter(keys, on, like=df), on)
    return candidates.join(keys.hint("merge"), list(on), "left_semi")


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether stored keys are small enough to broadcast, allowing for decompression."""
    return fits_broadcast(keys, KEY_INFLATION)


def _word() -> Column:
    return F.col(KEY_HASH).bitwiseAND(SIEVE_WORDS - 1)


def _bits() -> Column:
    """Build a key's bitmask from the high bits of its hash. The low bits select the word."""
    mask = F.lit(0)
    for i in range(1, BITS_PER_KEY + 1):
        position = F.shiftright(KEY_HASH, 64 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask
