"""Build and maintain the SCD Type 2 dimension table, partitioned by version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.operators import intervals, scd2
from annals.operators.corrections import upsert_rows
from annals.plans.warehouse import Warehouse
from annals.sources.scratch import materialize
from annals.sources.tables import TableSpec, Table
from annals.specs import ScdSpec

CHANGES = "dimension_changes"
PUBLISHED = "published_dimension"


def dimension_layout(
    schema: StructType, scd: ScdSpec, check_labels: bool = False
) -> TableSpec:
    """Return a table spec partitioned by version and keyed by entity and start period."""
    return TableSpec(
        schema, scd.period, scd.interval_key, scd.domains if check_labels else {}
    )


def import_dimension(
    warehouse: Warehouse, df: DataFrame, scd: ScdSpec, version: int
) -> Table:
    """Import an externally built dimension as of ``version``, including any invalid records."""
    table = warehouse.dimension
    check_labels = table.exists() and bool(table.layout.domains)
    table.overwrite(
        df, dimension_layout(df.schema, scd, check_labels), check_first=True
    )
    return (
        table
        if version in table.partitions()
        else table.replace(df.limit(0), [version])
    )


def import_valid_version(
    warehouse: Warehouse, df: DataFrame, scd: ScdSpec, version: int
) -> Table:
    """Import the valid records of an externally built dimension and quarantine the rest."""
    table = warehouse.dimension.create(dimension_layout(df.schema, scd))
    return table.replace(
        _quarantine_invalid_records(warehouse, df, scd, version),
        [version],
        check_first=True,
    )


def store_version(
    warehouse: Warehouse,
    df: DataFrame,
    scd: ScdSpec,
    version: int,
    check_labels: bool = False,
) -> Table:
    """Write a complete version to its own partition, creating the table if needed.

    By default, labels from stored states are preserved. With ``check_labels``, the table rejects
    unknown labels in this and all subsequent writes.
    """
    table = warehouse.dimension.create(dimension_layout(df.schema, scd, check_labels))
    if check_labels:
        table.require_labels(scd.domains)
    return table.replace(df.sortWithinPartitions(*scd.interval_key), [version])


def build_version(
    warehouse: Warehouse,
    states: DataFrame,
    scd: ScdSpec,
    version: int,
    check_labels: bool = False,
) -> Table:
    """Build and write a dimension version from all states up to ``version``."""
    version_df = scd2.build_scd2(states, scd, version)
    return store_version(warehouse, version_df, scd, version, check_labels)


def advance_version(
    warehouse: Warehouse, states: DataFrame, scd: ScdSpec, period: int
) -> Table:
    """Write version ``period`` by applying that period's states to the previous version."""
    version_df = scd2.advance_scd2(
        read_version(warehouse, period - 1), states, scd, period
    )
    return warehouse.dimension.replace(version_df, [period])


def upsert_version(
    warehouse: Warehouse, states: DataFrame, scd: ScdSpec, period: int
) -> DataFrame:
    """Advance the previous version to ``period`` with an in-place upsert, retaining no copy.

    Returns the labelled changes. They are logged before being applied, so a rerun skips the
    upsert and returns the same changes. Invalid records remain in the previous partition.
    """
    table = warehouse.dimension
    change_log = warehouse.table(CHANGES)
    if table.last_batch < period:
        previous_df = read_version(warehouse, period - 1)
        changes = scd2.label_changes(previous_df, states, scd, period)
        changes = changes.withColumn(scd.period, F.lit(period))
        change_log.create(TableSpec(changes.schema, scd.period)).replace(
            changes, [period]
        )
        valid_df = scd2.with_version(
            scd2.valid_records(previous_df, scd, period - 1), scd, period
        )
        invalid_df = scd2.invalid_records(previous_df, scd, period - 1).select(
            *scd.columns
        )
        target_df = valid_df.unionByName(invalid_df).unionByName(table.read([period]))
        upserted_df = upsert_rows(
            target_df, change_log.read([period]).drop(scd2.BRANCH), scd.interval_key
        )
        table.replace(upserted_df, [period - 1, period], batch=period)
    return change_log.read([period]).drop(scd.period)


def apply_late_states(
    warehouse: Warehouse, late_states: DataFrame, scd: ScdSpec, first: int, version: int
) -> DataFrame:
    """Rebuild the intervals of entities with late-arriving states and return the stored result.

    Invalid records for these entities are quarantined.
    """
    keys = list(scd.keys)
    existing_df = read_version(warehouse, version)
    late_states = late_states.filter(F.col(scd.period).between(first, version))
    affected_keys = materialize(late_states.select(*keys).distinct())
    affected_df = _quarantine_invalid_records(
        warehouse, existing_df.join(affected_keys, keys, "left_semi"), scd, version
    )
    repaired_df = intervals.overlay_states(
        affected_df, late_states, scd, first, version
    )
    table = warehouse.dimension.replace(
        upsert_rows(existing_df, repaired_df, keys, affected_keys), [version]
    )
    return table.read([version]).join(affected_keys, keys, "left_semi")


def compact_version(
    warehouse: Warehouse, scd: ScdSpec, first: int, version: int
) -> Table:
    """Resolve overlaps and merge split intervals in a version, quarantining invalid records."""
    valid_df = _quarantine_invalid_records(
        warehouse, read_version(warehouse, version), scd, version
    )
    return warehouse.dimension.replace(
        intervals.compact(valid_df, scd, first, version), [version]
    )


def roll_back(
    warehouse: Warehouse, scd: ScdSpec, version: int, target_version: int
) -> Table:
    """Restore the earlier ``target_version`` from ``version``, which remains readable."""
    restored_df = intervals.rollback(
        read_version(warehouse, version), scd, version, target_version
    )
    return warehouse.dimension.replace(restored_df, [target_version])


def publish_version(
    warehouse: Warehouse, dimension: DataFrame, scd: ScdSpec, version: int
) -> Table:
    """Publish a version for reporting tools, preserving previously published interval IDs."""
    table = warehouse.table(PUBLISHED)
    valid_df = scd2.valid_records(dimension, scd, version)
    enriched_df = intervals.with_timeline_context(valid_df, scd, version)
    published_df = intervals.with_interval_ids(
        enriched_df, scd, table.read() if table.exists() else None
    )
    return table.overwrite(
        published_df, TableSpec(published_df.schema, key=(intervals.INTERVAL_ID_COL,))
    )


def read_version(warehouse: Warehouse, version: int) -> DataFrame:
    """Read a version. Raise if it is missing, since building on it would lose all history."""
    table = warehouse.dimension
    if version not in table.partitions():
        raise ValueError(f"version {version} is not stored, only {table.partitions()}")
    return table.read([version])


def _quarantine_invalid_records(
    warehouse: Warehouse, df: DataFrame, scd: ScdSpec, version: int
) -> DataFrame:
    """Add invalid records to the version's quarantine and return the valid records."""
    invalid_df = scd2.invalid_records(df, scd, version)
    warehouse.add_to_quarantine("dimension", str(version), invalid_df)
    return scd2.valid_records(df, scd, version)
