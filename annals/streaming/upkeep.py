"""Streaming updates to the snapshot, dimension and corrected fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from annals.functions.predicates import any_null
from annals.operators.cleaning import (
    get_accepted_rows,
    validate_keys,
    get_rejected_rows,
    build_duplicate_key_filter,
    mark_valid,
    split_valid_and_suspect,
)
from annals.operators.cumulative import snapshot_as_of
from annals.operators.intervals import compact, overlay_states
from annals.operators.sieve import split_by_key_filter, filtered_semi_join
from annals.plans.erasure import exclude_erased
from annals.plans.facts import merge_feed
from annals.plans.intake import find_rejected_or_duplicate_keys, filter_load_range
from annals.plans.warehouse import Warehouse
from annals.sources.scratch import ScratchSpace
from annals.sources.tables import TableSpec, Table, create_empty_df
from annals.specs import CumulativeSpec, Domains, FeedSpec, ScdSpec
from annals.streaming.runner import StreamOptions, start_stream

LIVE_SNAPSHOT = "live_snapshot"
LIVE_DIMENSION = "live_dimension"


def maintain_snapshot(
    warehouse: Warehouse,
    facts: DataFrame,
    spec: CumulativeSpec,
    first_period: int,
    last_period: int,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain the snapshot as of ``last_period`` in ``live_snapshot`` from a stream of facts."""

    def recompute(accepted_df: DataFrame, _: DataFrame | None = None) -> DataFrame:
        return snapshot_as_of(accepted_df, spec, first_period, last_period)

    schema = recompute(create_empty_df(warehouse.spark, facts.schema)).schema
    target = warehouse.table(LIVE_SNAPSHOT).create(TableSpec(schema, key=spec.keys))
    input_df = filter_load_range(facts, spec.period, first_period, last_period)
    process_batch = _make_recompute_handler(
        warehouse, "facts", facts.schema, spec.fact_key, {}, target, recompute
    )
    return start_stream(warehouse, LIVE_SNAPSHOT, input_df, process_batch, options)


def maintain_dimension(
    warehouse: Warehouse,
    intervals: DataFrame,
    states: DataFrame,
    scd: ScdSpec,
    first_period: int,
    last_period: int,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain version ``last_period`` in ``live_dimension`` as states for any period arrive.

    A streamed state overrides the initial ``intervals``. These are persisted because they apply
    again if a conflict retracts the state.
    """
    baseline = warehouse.table(f"{LIVE_DIMENSION}_origin")
    target = warehouse.table(LIVE_DIMENSION)
    if not target.exists():
        baseline.overwrite(intervals, TableSpec(intervals.schema))
        initial_df = compact(intervals, scd, first_period, last_period)
        target.overwrite(initial_df, TableSpec(initial_df.schema, key=scd.interval_key))

    def recompute(accepted_df: DataFrame, affected_keys: DataFrame) -> DataFrame:
        baseline_df = baseline.read().join(affected_keys, list(scd.keys), "left_semi")
        return overlay_states(baseline_df, accepted_df, scd, first_period, last_period)

    input_df = filter_load_range(states, scd.period, first_period, last_period)
    process_batch = _make_recompute_handler(
        warehouse,
        "states",
        states.schema,
        scd.state_key,
        scd.domains,
        target,
        recompute,
    )
    return start_stream(warehouse, LIVE_DIMENSION, input_df, process_batch, options)


def maintain_facts(
    warehouse: Warehouse,
    feed: DataFrame,
    spec: CumulativeSpec,
    feed_spec: FeedSpec,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Merge a streaming CDC feed into the fact table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_feed(warehouse, batch_df, spec, feed_spec, load=f"batch-{batch_id}")

    return start_stream(warehouse, "facts", feed, process_batch, options)


def _make_recompute_handler(
    warehouse: Warehouse,
    source: str,
    schema: StructType,
    key: Sequence[str],
    domains: Domains,
    target: Table,
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that validates rows against all prior rows and recomputes entities.

    A table with one validation result per key lets a late conflict retract an accepted row. It is
    committed last, with the batch id, so an interrupted batch is replayed in full from the same
    results and a completed batch is skipped. Rows are compared only for keys that are duplicated
    within or across batches.
    """
    *entity_cols, _ = key
    empty_df = validate_keys(create_empty_df(warehouse.spark, schema), key, domains)
    validation_table = warehouse.table(f"verdicts/{source}").create(
        TableSpec(empty_df.schema)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if validation_table.last_batch >= batch_id:
            return
        df = exclude_erased(warehouse, batch_df, entity_cols)
        with ScratchSpace(warehouse.spark) as scratch:
            affected_keys = scratch.keep(
                df.filter(~any_null(key)).select(*entity_cols).distinct()
            )
            prior_results = scratch.keep(
                filtered_semi_join(validation_table.read(), affected_keys, entity_cols)
            )
            all_keys = df.select(*key).union(prior_results.select(*key))
            duplicate_filter = scratch.keep(build_duplicate_key_filter(all_keys, key))
            valid_df, suspect_df = split_valid_and_suspect(
                df, duplicate_filter, key, domains
            )
            unchanged_results, to_revalidate = split_by_key_filter(
                prior_results, duplicate_filter, key
            )
            new_results = scratch.keep(
                validate_keys(suspect_df, key, domains, to_revalidate)
            )
            rejected_df = get_rejected_rows(
                suspect_df,
                find_rejected_or_duplicate_keys(new_results, key, scratch),
                key,
                to_revalidate,
            )
            warehouse.quarantine(source, f"batch-{batch_id}", rejected_df)
            results = new_results.unionByName(unchanged_results).unionByName(
                mark_valid(valid_df)
            )
            target.upsert(
                recompute(get_accepted_rows(results), affected_keys),
                entity_cols,
                affected_keys,
                batch_id,
            )
            validation_table.upsert(
                results.filter(~any_null(key)), entity_cols, batch=batch_id
            )

    return process_batch
