"""Historical corrections: change data feeds for facts, and patches and repairs for snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.history import (
    history_length,
    derive_state_columns,
    is_valid_history,
    coalesce_to_empty_array,
)
from annals.functions.predicates import any_null
from annals.operators.constraints import NULL_KEY
from annals.operators.cumulative import derive_state
from annals.operators.histories import POSITION_COL, explode_history, snapshot_at
from annals.specs import CumulativeSpec, FeedSpec


def get_invalid_changes(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return changes that cannot be applied, with a ``reason`` of ``null_key`` or ``unknown_kind``."""
    return feed.withColumn("reason", _rejection_reason(spec)).filter(
        F.col("reason").isNotNull()
    )


def get_valid_changes(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    return feed.filter(_rejection_reason(spec).isNull())


def get_latest_changes(
    feed: DataFrame, spec: FeedSpec, previous_changes: DataFrame | None = None
) -> DataFrame:
    """Return the latest change per key, regardless of out-of-order or duplicate delivery.

    Deletes are kept as tombstones with null values, so a late-arriving older upsert cannot
    restore the key. If given, ``previous_changes`` must have the output schema and is merged with
    the feed; a row with a null sequence is superseded by any change.
    """
    is_delete = F.col(spec.kind) == spec.delete
    passthrough_cols = (*spec.key, spec.sequence, *spec.metadata)
    value_cols = [
        name for name in feed.columns if name not in (*passthrough_cols, spec.kind)
    ]
    changes = get_valid_changes(feed, spec).select(
        *passthrough_cols,
        is_delete.alias(spec.deleted_col),
        *(F.when(~is_delete, F.col(name)).alias(name) for name in value_cols),
    )
    if previous_changes is not None:
        changes = changes.unionByName(previous_changes)
    change = F.struct(spec.sequence, *spec.metadata, spec.deleted_col, *value_cols)
    latest_changes = changes.groupBy(*spec.key).agg(F.max(change).alias("_winner"))
    return latest_changes.select(*spec.key, "_winner.*")


def apply_changes(
    target_df: DataFrame, changes: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to a DataFrame with unique keys."""
    upserts = changes.filter(~F.col(spec.deleted_col)).select(*target_df.columns)
    return upsert_rows(target_df, upserts, spec.key, replaced=changes)


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    join_keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, matching rows on ``join_keys``.

    ``replaced`` overrides which keys are removed from the target, for when some have no source row.
    """
    keys_to_remove = (source_df if replaced is None else replaced).select(*join_keys)
    return (
        target_df.join(keys_to_remove, list(join_keys), "left_anti")
        .select(*target_df.columns)
        .unionByName(source_df)
    )


def patch_histories(
    snapshots: DataFrame, late_facts: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Merge late-arriving facts into the histories of the ``period`` snapshot, in period order.

    Earlier facts are not required. A late fact replaces the element for its period. Patched
    histories also drop elements with a null period and keep only the last element per period. A
    late attribute fills a null, but overwrites an existing value only if no stored element is
    newer. Entities without late facts are unchanged.
    """
    patches = (
        late_facts.filter(F.col(spec.period) <= period)
        .groupBy(*spec.keys)
        .agg(
            F.collect_list(F.struct(*spec.element_fields)).alias("_late"),
            *(
                _latest_non_null(name, spec).alias(f"_late_{name}")
                for name in spec.attributes
            ),
        )
    )
    stored_history = coalesce_to_empty_array(F.col(spec.history_col))

    def should_keep(element: Column, index: Column) -> Column:
        following_periods = F.slice(
            stored_history[spec.period], index + 2, F.size(stored_history)
        )
        superseding_periods = F.concat(following_periods, F.col("_late")[spec.period])
        return F.array_position(superseding_periods, element[spec.period]) == 0

    def merge_attribute(name: str) -> Column:
        update = F.col(f"_late_{name}")
        is_stale = update[spec.period] < F.array_max(F.col("_kept")[spec.period])
        return F.coalesce(F.when(is_stale, F.col(name)), update[name], F.col(name))

    snapshot = snapshot_at(snapshots, spec, period)
    patched_df = (
        patches.join(snapshot, list(spec.keys), "left")
        .withColumn("_kept", F.filter(stored_history, should_keep))
        .select(
            *spec.keys,
            *(merge_attribute(name).alias(name) for name in spec.attributes),
            F.sort_array(F.concat("_kept", "_late")).alias(spec.history_col),
            F.lit(period).alias(spec.snapshot_col),
        )
    )
    return upsert_rows(
        snapshot, derive_state(patched_df, spec), spec.keys, replaced=patches
    )


def repair_snapshots(
    snapshots: DataFrame, spec: CumulativeSpec, first_period: int, last_period: int
) -> DataFrame:
    """Rebuild snapshots ``first_period`` through ``last_period`` from their redundant histories.

    Histories are append-only, so every period found in any of an entity's rows is kept, however
    old. Its values come from the latest valid history that contains it, preserving late patches.
    If only invalid histories contain it, a majority vote decides, with ties going to the latest.
    Missing rows are added, state is recomputed and null attributes are forward-filled. Rows with
    no underlying facts keep their existing state.
    """
    stored_df = snapshots.filter(
        F.col(spec.snapshot_col).between(first_period, last_period)
    )
    latest_valid_snapshot = F.max(F.when(F.col("_sound"), F.col(spec.snapshot_col)))
    latest_occurrence = F.max(F.struct(spec.snapshot_col, POSITION_COL))
    full_histories = (
        explode_history(
            stored_df, spec, spec.snapshot_col, is_valid_history(spec).alias("_sound")
        )
        .filter(F.col(spec.period) <= F.col(spec.snapshot_col))
        .groupBy(*spec.keys, *spec.element_fields)
        .agg(
            F.struct(latest_valid_snapshot, F.count("*"), latest_occurrence).alias(
                "_support"
            )
        )
        .groupBy(*spec.fact_key)
        .agg(F.max_by(F.struct(*spec.element_fields), "_support").alias("_fact"))
        .groupBy(*spec.keys)
        .agg(F.sort_array(F.collect_list("_fact")).alias("_career"))
    )
    periods = F.sequence(
        F.greatest(F.col("_career")[0][spec.period], F.lit(first_period)),
        F.lit(last_period),
    )
    history = F.filter(
        "_career", lambda fact: fact[spec.period] <= F.col(spec.snapshot_col)
    )
    rebuilt_df = full_histories.withColumn(spec.snapshot_col, F.explode(periods))
    rebuilt_df = rebuilt_df.withColumn(spec.history_col, history)
    rebuilt_df = derive_state(rebuilt_df, replace(spec, attributes=()))
    state = F.struct(
        *(name for name in rebuilt_df.columns if name not in spec.snapshot_key)
    )
    cumulative_window = Window.partitionBy(*spec.keys).orderBy(spec.snapshot_col)
    return (
        rebuilt_df.select(*spec.snapshot_key, state.alias("_rebuilt"))
        .join(stored_df, list(spec.snapshot_key), "full")
        .withColumn("_state", F.coalesce("_rebuilt", state))
        .select(
            *spec.snapshot_key,
            *(
                F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
                for name in spec.attributes
            ),
            "_state.*",
        )
        .select(*spec.snapshot_columns)
    )


def diff_histories(
    old_df: DataFrame,
    new_df: DataFrame,
    spec: CumulativeSpec,
    last_period: int,
    partial: bool = False,
) -> DataFrame:
    """Return rows whose histories differ between two backfills, with their state in the new one.

    Only the ``last_period`` snapshots are read, since they contain the full histories. An
    entity's rows differ from the period of its first differing element onward.

    If ``partial`` is set, entities missing from ``new_df`` are treated as unchanged, and deleted
    entities must appear in it with a null history.
    """

    def select_histories(snapshots: DataFrame, alias: str) -> DataFrame:
        history = F.col(spec.history_col).alias(alias)
        return snapshot_at(snapshots, spec, last_period).select(*spec.keys, history)

    before = coalesce_to_empty_array(F.col("_before"))
    after = coalesce_to_empty_array(F.col("_after"))
    symmetric_diff = F.concat(
        F.array_except(before, after), F.array_except(after, before)
    )
    period = F.col(spec.snapshot_col)
    has_history = history_length(spec) > 0
    change_type = (
        F.when(~has_history, "removed")
        .when(F.array_min(before[spec.period]) <= period, "changed")
        .otherwise("added")
    )
    state = {"history_length": history_length(spec), **derive_state_columns(spec)}
    return (
        select_histories(old_df, "_before")
        .join(
            select_histories(new_df, "_after"),
            list(spec.keys),
            "right" if partial else "full",
        )
        .filter(before != after)
        .withColumn("_since", F.array_min(symmetric_diff[spec.period]))
        .withColumn(
            spec.snapshot_col, F.explode(F.sequence("_since", F.lit(last_period)))
        )
        .withColumn(
            spec.history_col,
            F.filter(after, lambda element: element[spec.period] <= period),
        )
        .select(
            *spec.snapshot_key,
            change_type.alias("change_type"),
            *(F.when(has_history, value).alias(name) for name, value in state.items()),
        )
    )


def _rejection_reason(spec: FeedSpec) -> Column:
    return (
        F.when(any_null(spec.key), NULL_KEY)
        .when(F.col(spec.kind).isin(spec.upsert, spec.delete), None)
        .otherwise("unknown_kind")
    )


def _latest_non_null(name: str, spec: CumulativeSpec) -> Column:
    return F.max(F.when(F.col(name).isNotNull(), F.struct(spec.period, name)))
