"""Maintain a table of all fact versions from change feed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.operators.corrections import get_invalid_changes, get_valid_changes
from annals.operators.sieve import filtered_semi_join
from annals.operators.versions import (
    CLOSED,
    OPENED,
    STATUS,
    VERSION,
    build_row_versions,
)
from annals.plans.erasure import exclude_erased
from annals.plans.warehouse import Warehouse
from annals.sources.scratch import ScratchSpace
from annals.sources.tables import TableSpec, Table, create_empty_df
from annals.specs import FeedSpec

VERSIONS = "fact_versions"
CHANGE_LOG = "fact_changes"


def store_initial_versions(
    warehouse: Warehouse, facts: DataFrame, feed_schema: StructType, feed_spec: FeedSpec
) -> Table:
    """Reinitialize the table with each fact as the first, open version of its key."""
    warehouse.table(CHANGE_LOG).create(TableSpec(feed_schema), replace=True)
    initial_versions = build_row_versions(
        facts, create_empty_df(warehouse.spark, feed_schema), feed_spec
    )
    return warehouse.table(VERSIONS).overwrite(
        initial_versions,
        TableSpec(initial_versions.schema, key=(*feed_spec.key, VERSION)),
    )


def apply_change_batch(
    warehouse: Warehouse, feed: DataFrame, feed_spec: FeedSpec, load: str
) -> Table:
    """Append a batch to the change log and rebuild the affected keys' versions from the log.

    Replaying the log puts late-arriving changes in order and makes applying a batch idempotent.
    Invalid changes are quarantined under the name ``load``.
    """
    change_log = warehouse.table(CHANGE_LOG)
    versions_table = warehouse.table(VERSIONS)
    key = list(feed_spec.key)
    feed = exclude_erased(warehouse, feed, key[:-1])
    warehouse.quarantine("changes", load, get_invalid_changes(feed, feed_spec))
    valid_changes = get_valid_changes(feed, feed_spec).distinct()
    change_log.append(
        valid_changes.join(change_log.read(), feed_spec.sequence, "left_anti")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        affected_keys = scratch.keep(valid_changes.select(*key).distinct())
        initial_facts = versions_table.read().filter(F.col(OPENED).isNull())
        initial_facts = initial_facts.drop(VERSION, OPENED, CLOSED, STATUS)
        initial_facts = scratch.keep(
            filtered_semi_join(initial_facts, affected_keys, key)
        )
        changes = scratch.keep(
            filtered_semi_join(change_log.read(), affected_keys, key)
        )
        return versions_table.upsert(
            build_row_versions(initial_facts, changes, feed_spec), key
        )
