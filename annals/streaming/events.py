"""Aggregation and sessionization of event streams. Deduplicate redelivered events first."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annals.operators.sequences import STARTED, merge_sessions
from annals.plans.warehouse import Warehouse
from annals.sources.tables import TableSpec, create_empty_df
from annals.streaming.runner import StreamOptions, start_stream


def maintain_aggregate(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    key: Sequence[str],
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into a table."""
    table = warehouse.table(name).create(TableSpec(aggregate_df.schema, key=tuple(key)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, key, batch=batch_id)

    return start_stream(
        warehouse, name, aggregate_df, process_batch, options, output_mode="update"
    )


def maintain_totals(
    warehouse: Warehouse,
    name: str,
    events: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Add each micro-batch's totals to a report table exactly once, summing all non-key columns.

    ``aggregate_fn`` receives a static DataFrame, so it may use joins unsupported in streaming.
    """
    schema = aggregate_fn(create_empty_df(warehouse.spark, events.schema)).schema
    table = warehouse.table(name).create(TableSpec(schema))
    sum_exprs = [
        F.sum(column).alias(column) for column in schema.names if column not in key
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch < batch_id:
            combined_df = table.read().unionByName(aggregate_fn(batch_df))
            table.overwrite(combined_df.groupBy(*key).agg(*sum_exprs), batch=batch_id)

    return start_stream(warehouse, name, events, process_batch, options)


def maintain_sessions(
    warehouse: Warehouse,
    name: str,
    events: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str],
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain each entity's sessions, merging them when a late event bridges a gap.

    ``events`` must have the columns that ``merge_sessions`` expects.
    """
    empty_df = merge_sessions(
        create_empty_df(warehouse.spark, events.schema), keys, max_gap, sum_cols
    )
    table = warehouse.table(name).create(
        TableSpec(empty_df.schema, key=(*keys, STARTED))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch < batch_id:
            affected_df = table.read().join(
                batch_df.select(*keys).distinct(), list(keys), "left_semi"
            )
            merged_df = merge_sessions(
                affected_df.unionByName(batch_df), keys, max_gap, sum_cols
            )
            table.upsert(merged_df, keys, batch=batch_id)

    return start_stream(warehouse, name, events, process_batch, options)
