"""Erase entities from a warehouse and prevent later loads from re-ingesting them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.predicates import any_null
from annals.operators.sieve import build_key_filter, split_by_key_filter
from annals.operators.skew import fits_broadcast, find_hot_keys, lookup_join
from annals.plans.warehouse import Warehouse
from annals.sources.scratch import ScratchSpace
from annals.sources.tables import TableSpec

ERASED = "erased"

_DIGEST = "erased_digest"
_N_ROWS = "_n_rows"


@dataclass(frozen=True)
class _FilterMatches:
    """The erasure list's key filter (``sieve``) and the stored digests that match it.

    ``caught`` holds all matches with their row counts; ``spared`` holds the false positives.
    """

    sieve: DataFrame
    caught: DataFrame
    spared: DataFrame


def erase_entities(
    warehouse: Warehouse, entities: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Delete entities from every table that has the key columns, including quarantine tables.

    Key digests, rather than raw keys, are first added to an erasure list that every load checks.
    An interrupted run is completed by the next one, and unaffected tables are not rewritten.
    Rows with a null key are retained. Unparsed text lines and streaming state are not searched.

    Superseded files written by this run are removed. Returns the stale directories left by other
    runs, which the caller must delete to complete the erasure.
    """
    digests = entities.filter(~any_null(keys)).select(_digest(keys)).distinct()
    erasure_table = warehouse.table(ERASED).create(TableSpec(digests.schema))
    erasure_table.append(digests.join(erasure_table.read(), _DIGEST, "left_anti"))
    tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    digests_by_table = {
        name: table.read().select(_digest(keys))
        for name, table in tables.items()
        if set(keys) <= set(table.layout.schema.names)
    }
    stale_dirs = []
    with ScratchSpace(warehouse.spark) as scratch:
        affected_tables, filter_matches = _find_affected_tables(
            digests_by_table, erasure_table.read(), scratch
        )
        for name in digests_by_table:
            if tables[name].has_upserts or name in affected_tables:
                tables[name].retain(
                    lambda df: exclude_erased(warehouse, df, keys, filter_matches)
                )
            stale_dirs += tables[name].free_space()
    return stale_dirs


def exclude_erased(
    warehouse: Warehouse,
    df: DataFrame,
    keys: Sequence[str],
    filter_matches: _FilterMatches | None = None,
) -> DataFrame:
    """Filter out the rows of erased entities. This is a no-op if nothing has been erased.

    ``filter_matches`` must come from a scan that covered ``df``. Its key filter and small set of
    known false positives allow all rows to be filtered in a single pass.
    """
    erasure_table = warehouse.table(ERASED)
    if not erasure_table.exists():
        return df
    erased_digests = erasure_table.read()
    hashed_df = df.select("*", _digest(keys))
    if filter_matches and fits_broadcast(filter_matches.spared):
        hashed_df = lookup_join(hashed_df, filter_matches.spared, [_DIGEST])
        retained_df, _ = split_by_key_filter(
            hashed_df,
            filter_matches.sieve,
            [_DIGEST],
            unless=F.col(_N_ROWS).isNotNull(),
        )
    else:
        hot_keys = (
            find_hot_keys(filter_matches.caught, [_DIGEST], F.col(_N_ROWS))
            if filter_matches
            else None
        )
        unmatched_df, candidates = _split_erasure_candidates(hashed_df, erased_digests)
        retained_df = unmatched_df.unionByName(
            lookup_join(candidates, erased_digests, [_DIGEST], "left_anti", hot_keys)
        )
    return retained_df.select(*df.columns)


def _find_affected_tables(
    digests_by_table: dict[str, DataFrame],
    erased_digests: DataFrame,
    scratch: ScratchSpace,
) -> tuple[set[str], _FilterMatches | None]:
    """Find the tables that contain an erased digest, scanning each at most once.

    If the erasure list can be broadcast, each scan stops at the first match. Otherwise, all tables
    are checked against a key filter together, and the matches are materialized for the rewrites.
    """
    if not digests_by_table or fits_broadcast(erased_digests):
        matches_by_table = {
            name: lookup_join(
                digests_by_table[name], erased_digests, [_DIGEST], "left_semi"
            )
            for name in digests_by_table
        }
        return {
            name for name in matches_by_table if not matches_by_table[name].isEmpty()
        }, None
    key_filter = scratch.keep(build_key_filter(erased_digests, [_DIGEST]))
    tagged_dfs = (
        digests.withColumn("_table", F.lit(name))
        for name, digests in digests_by_table.items()
    )
    _, candidates = split_by_key_filter(
        reduce(DataFrame.union, tagged_dfs), key_filter, [_DIGEST]
    )
    row_counts = candidates.groupBy(_DIGEST, "_table").agg(F.count("*").alias(_N_ROWS))
    matches = scratch.keep(
        row_counts.join(
            erased_digests.withColumn("_listed", F.lit(True)), _DIGEST, "left"
        )
    )
    false_positives = matches.filter(F.col("_listed").isNull())
    false_positive_counts = scratch.keep(
        false_positives.groupBy(_DIGEST).agg(F.sum(_N_ROWS).alias(_N_ROWS))
    )
    affected_tables = matches.filter("_listed").select("_table").distinct()
    return {name for (name,) in affected_tables.collect()}, _FilterMatches(
        key_filter, matches, false_positive_counts
    )


def _split_erasure_candidates(
    df: DataFrame, erased_digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that can skip the erasure list lookup and candidates that need it.

    This avoids shuffling entire tables when the list is too large to broadcast.
    """
    if fits_broadcast(erased_digests):
        return df.limit(0), df
    return split_by_key_filter(
        df, build_key_filter(erased_digests, [_DIGEST]), [_DIGEST]
    )


def _digest(keys: Sequence[str]) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in keys))
    return F.unhex(F.sha2(F.to_json(values), 256)).alias(_DIGEST)
