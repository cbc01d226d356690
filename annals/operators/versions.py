"""Row version history built from a change feed, for point-in-time queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.predicates import differs
from annals.operators.sieve import build_key_filter, split_by_key_filter
from annals.specs import FeedSpec

VERSION = "version_no"
OPENED = "opened_by"
CLOSED = "closed_by"
STATUS = "status"

# Maximum number of changes in a window partition, even for a hot key.
CHANGES_PER_CHUNK = 100_000


def build_row_versions(
    base: DataFrame, changes: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Build row history from a base table with a unique key and deduplicated, valid changes.

    Upserts identical to the current version and deletes of missing rows are no-ops. Each version
    has a ``version_no`` starting at 1 and a ``status``: ``current``, ``replaced`` or ``deleted``.
    ``opened_by`` (null for base rows) and ``closed_by`` hold the sequence and metadata of the
    changes that opened and closed it. Base rows ruled out by the Bloom filter are not shuffled.
    """
    unchanged, candidates = split_by_key_filter(
        base, build_key_filter(changes, spec.key, like=base), spec.key
    )
    initial = unchanged.withColumns({VERSION: F.lit(1), STATUS: F.lit("current")})
    return _build_changed_versions(candidates, changes, spec).unionByName(
        initial, allowMissingColumns=True
    )


def _build_changed_versions(
    base: DataFrame, changes: DataFrame, spec: FeedSpec
) -> DataFrame:
    keys = list(spec.key)
    values = F.struct(*(name for name in base.columns if name not in keys))
    is_delete = F.col(spec.kind) == spec.delete
    change = F.struct(
        F.struct(spec.sequence, *spec.metadata).alias("id"), is_delete.alias("deletes")
    )
    events = changes.select(
        *keys,
        F.floor(F.col(spec.sequence) / CHANGES_PER_CHUNK).alias("_chunk"),
        change.alias("_change"),
        F.when(~is_delete, values).alias("_state"),
    ).unionByName(
        base.select(*keys, F.lit(-(2**63)).alias("_chunk"), values.alias("_state")),
        allowMissingColumns=True,
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_change")
    is_first = F.row_number().over(chunk_window) == 1
    is_change = ~is_first & differs(F.col("_state"), F.lag("_state").over(chunk_window))
    events = events.withColumns({"_leads": is_first, "_counts": is_change}).filter(
        "_leads OR _counts"
    )
    closing_change = F.coalesce(F.lead("_change").over(chunk_window), "_next_change")
    version_number = F.col("_opened_before") + F.count("_state").over(chunk_window)
    status = (
        F.when(F.col("_closing").isNull(), "current")
        .when(F.col("_closing.deletes"), "deleted")
        .otherwise("replaced")
    )
    return (
        events.join(_resolve_chunk_boundaries(events, keys), [*keys, "_chunk"])
        .filter("_counts OR _lead_counts")
        .withColumns({"_closing": closing_change, VERSION: version_number.cast("int")})
        .filter(F.col("_state").isNotNull())
        .select(*keys, "_state.*", VERSION, "_change", "_closing")
        .select(
            *base.columns,
            VERSION,
            F.col("_change.id").alias(OPENED),
            F.col("_closing.id").alias(CLOSED),
            status.alias(STATUS),
        )
    )


def as_of_change(versions: DataFrame, spec: FeedSpec, sequence: int) -> DataFrame:
    """Return the table as of the given change sequence number, inclusive."""
    opened, closed = (F.col(name)[spec.sequence] for name in (OPENED, CLOSED))
    is_valid = (opened.isNull() | (opened <= sequence)) & (
        closed.isNull() | (closed > sequence)
    )
    return versions.filter(is_valid).drop(VERSION, OPENED, CLOSED, STATUS)


def _resolve_chunk_boundaries(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Determine, for each chunk, whether its first event changes the state, how many versions
    were opened in earlier chunks, and the first effective change in later chunks."""
    is_first = F.col("_leads")
    is_change = F.col("_counts")
    forward, backward = (
        Window.partitionBy(*keys).orderBy(sort("_chunk")) for sort in (F.asc, F.desc)
    )
    earlier, later = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (forward, backward)
    )
    first_is_change = differs(
        F.col("_lead._state"), F.lag("_last._state").over(forward)
    )
    first_opens_version = F.col("_lead_counts") & F.col("_lead._state").isNotNull()
    n_opened = F.col("_opens") + first_opens_version.cast("int")
    first_change = F.when(F.col("_lead_counts"), F.col("_lead._change")).otherwise(
        F.col("_second")
    )
    return (
        events.groupBy(*keys, "_chunk")
        .agg(
            F.min(F.when(is_first, F.struct("_change", "_state"))).alias("_lead"),
            F.max(F.struct("_change", "_state")).alias("_last"),
            F.min(F.when(is_change, F.col("_change"))).alias("_second"),
            F.count_if(is_change & F.col("_state").isNotNull()).alias("_opens"),
        )
        .withColumn("_lead_counts", first_is_change)
        .select(
            *keys,
            "_chunk",
            "_lead_counts",
            F.coalesce(F.sum(n_opened).over(earlier), F.lit(0)).alias("_opened_before"),
            F.min(first_change).over(later).alias("_next_change"),
        )
    )
