"""Run detection and sessionization for event sequences with arbitrarily skewed keys.

Unlike periods, events per entity are unbounded, so these operators avoid processing all of an
entity's events in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.predicates import differs
from annals.operators.skew import find_hot_keys
from annals.sources.scratch import materialize

RUN = "run_no"
STARTED = "started_at"
ENDED = "ended_at"
FOLLOWED = "followed_at"
EVENTS = "n_events"


def collapse_runs(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Collapse each entity's consecutive events with the same ``state`` into one row per run.

    ``order_by`` must be unique per entity and start with the event time. Each run has a zero-based
    number, the times of its first and last events and of the next event, and an event count.

    Events are shuffled once. Hot keys are partitioned by ``chunk``, an expression that increases
    with event time, such as the date; it defaults to the event time itself. Only the runs of hot
    keys are then merged and renumbered across chunk boundaries.
    """
    partial_runs = materialize(runs_within_chunks(events, keys, order_by, state, chunk))
    chunked_runs = partial_runs.filter(F.col("_chunk").isNotNull())
    offsets = _compute_chunk_run_offsets(chunked_runs, keys, state)
    run_number = F.col("_piece") + F.coalesce("_offset", F.lit(0))
    renumbered = chunked_runs.join(offsets, [*keys, "_chunk"], "left").withColumn(
        RUN, run_number
    )
    # A chunk that starts a new run also supplies followed_at for the previous run.
    boundary_transitions = offsets.filter(~F.col("_continues")).select(
        *keys,
        (F.col("_offset") - 1).alias(RUN),
        F.col("_state_before").alias(state),
        F.col("_opens_at").alias(FOLLOWED),
    )
    merged_runs = (
        renumbered.unionByName(boundary_transitions, allowMissingColumns=True)
        .groupBy(*keys, RUN, state)
        .agg(
            F.min(STARTED).alias(STARTED),
            F.max(ENDED).alias(ENDED),
            F.max(FOLLOWED).alias(FOLLOWED),
            F.sum(EVENTS).alias(EVENTS),
        )
    )
    unchunked_runs = partial_runs.filter(F.col("_chunk").isNull()).withColumnRenamed(
        "_piece", RUN
    )
    return merged_runs.unionByName(unchunked_runs.drop("_chunk"))


def merge_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge an entity's sessions that overlap or are within ``max_gap``, summing ``sum_cols``.

    An event is a zero-length session, so this both sessionizes events and updates stored sessions.
    Sessions starting in the same tumbling window of length ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle, leaving one row per entity and window.
    """
    session_aggs = [
        F.min(STARTED).alias(STARTED),
        F.max(ENDED).alias(ENDED),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    tumbling_window = F.window(
        STARTED, f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    entity_window = Window.partitionBy(*keys).orderBy(STARTED)
    max_previous_end = F.max(ENDED).over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(*keys, tumbling_window)
        .agg(*session_aggs)
        .withColumn("_breaks", F.col(STARTED) - max_previous_end > F.lit(max_gap))
        .withColumn("_spell", F.count_if("_breaks").over(entity_window))
        .groupBy(*keys, "_spell")
        .agg(*session_aggs)
        .drop("_spell")
    )


def runs_within_chunks(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state: str,
    chunk: Column | None,
) -> DataFrame:
    """Compute per-chunk runs for ``collapse_runs``. ``_chunk`` is null unless the key is hot."""
    time, key_hash = order_by[0], F.col("_key_hash")
    window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    followed_at = F.when(
        differs(F.col(state), F.lead(state).over(window)), F.lead(time).over(window)
    )
    return (
        events.join(
            F.broadcast(find_hot_keys(events, keys)),
            F.xxhash64(*keys) == key_hash,
            "left",
        )
        .withColumn(
            "_chunk",
            F.when(key_hash.isNotNull(), F.col(time) if chunk is None else chunk),
        )
        .withColumn(FOLLOWED, followed_at)
        .withColumn("_piece", F.count(FOLLOWED).over(preceding))
        .groupBy(*keys, "_chunk", "_piece", state)
        .agg(
            F.min(time).alias(STARTED),
            F.max(time).alias(ENDED),
            F.max(FOLLOWED).alias(FOLLOWED),
            F.count("*").alias(EVENTS),
        )
    )


def _compute_chunk_run_offsets(
    runs: DataFrame, keys: Sequence[str], state: str
) -> DataFrame:
    """Compute the starting run number of each chunk after an entity's first."""
    chunks = runs.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_pieces"),
        F.min(STARTED).alias("_opens_at"),
        F.min_by(state, "_piece").alias("_first_state"),
        F.max_by(state, "_piece").alias("_last_state"),
    )
    entity_window = Window.partitionBy(*keys).orderBy("_chunk")
    n_prior_runs = F.sum("_pieces").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunks.withColumns(
            {
                "_earlier": n_prior_runs,
                "_state_before": F.lag("_last_state").over(entity_window),
            }
        )
        .filter(F.col("_earlier").isNotNull())
        .withColumn(
            "_continues", F.col("_first_state").eqNullSafe(F.col("_state_before"))
        )
        .withColumn(
            "_offset", F.col("_earlier") - F.count_if("_continues").over(entity_window)
        )
        .select(*keys, "_chunk", "_offset", "_continues", "_state_before", "_opens_at")
    )
