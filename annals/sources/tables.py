"""Parquet tables with validated, atomic writes.

Parquet has neither constraints nor transactions, so every write here follows the
write-audit-publish pattern. Spark writes the rows to a staging directory, a second job validates
the key and domain constraints, and only then does a new manifest commit the directory::

    snapshots/write=<id>/current_season=2022/part-*.parquet
    snapshots/_manifests/000000007.json

A job that fails midway therefore leaves the table unchanged, and a DataFrame read from the table
remains a consistent snapshot while the table is rewritten from it. Concurrent writers are not
supported.

Upserts are merge-on-read: they append only the changed rows. Write ids increase monotonically, so
readers filter out a row if a later upsert contains its key.
"""

from __future__ import annotations

import dataclasses
import json
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from annals.operators.constraints import ConstraintError, enforce_constraints
from annals.operators.sieve import (
    can_broadcast_keys,
    build_key_filter,
    split_by_key_filter,
)
from annals.operators.skew import estimated_bytes
from annals.session import overriding
from annals.sources import catalog
from annals.sources.folders import Directory, ManagedDirectory
from annals.specs import Domains

PartitionValue = int | str | None

UPSERTS_PER_COMPACTION = 16

# With these settings, Spark reads the row counts of whole directories from the Parquet footers.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Let each task write to this many partitions concurrently, to avoid sorting by partition and
# spilling. Small row groups and pages limit the memory buffered by the open files.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_PARTITION_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size": str(128 * 2**10),
}

_MANIFEST_DIR = "_manifests"
_MANIFEST_NAME_FORMAT = "{:09d}.json"
_WRITE_ID_COLUMN = "write"
_WRITE_PREFIX = f"{_WRITE_ID_COLUMN}="
_RETRACTED = "_withdrawn"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directories written by this process, keyed by path. It never deletes any others.
_owned_write_dirs: dict[str, ManagedDirectory] = {}
_pending_writes: set[str] = set()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partition column and constraints.

    The key must be non-null and unique within each partition.
    """

    schema: StructType
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    domains: Domains = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.partition_by:
            return
        if not isinstance(
            self.schema[self.partition_by].dataType, (IntegralType, StringType)
        ):
            raise ValueError(
                f"partition column {self.partition_by!r} must be an integer or text"
            )

    def check(self, rows: DataFrame) -> None:
        enforce_constraints(rows, self.key, self.domains, within=self.partition_by)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Match columns and nested fields by name, and cast them to the declared types."""
        if sorted(rows.columns) != sorted(self.schema.names):
            raise ConstraintError(
                "columns", f"expected {self.schema.names}, got {rows.columns}"
            )
        rows = rows.select(*self.schema.names)
        if rows.schema.simpleString() == self.schema.simpleString():
            return rows
        return rows.to(self.schema.toNullable())

    def partition_of(self, dir_name: str) -> PartitionValue:
        raw_value = unquote(dir_name.partition("=")[2])
        if raw_value == _NULL_PARTITION:
            return None
        is_string = isinstance(self.schema[self.partition_by].dataType, StringType)
        return raw_value if is_string else int(raw_value)


@dataclass(frozen=True)
class _Manifest:
    """A committed table version that maps each complete partition to its data directories."""

    layout: TableSpec
    folders: dict[PartitionValue, list[str]] = field(default_factory=dict)
    last_batch: int = -1
    number: int = 0
    upserts: list[str] = field(default_factory=list)
    upsert_key: list[str] = field(default_factory=list)
    thinned: list[PartitionValue] = field(default_factory=list)
    name: str | None = None
    published_at: float = 0.0

    def folders_of(
        self, partitions: Iterable[PartitionValue] | None = None
    ) -> list[str]:
        selected = self.folders if partitions is None else dict.fromkeys(partitions)
        return [name for value in selected for name in self.folders.get(value, [])]

    def to_json(self) -> str:
        layout = {**vars(self.layout), "schema": self.layout.schema.jsonValue()}
        return json.dumps(
            {**vars(self), "layout": layout, "folders": list(self.folders.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        payload = json.loads(text)
        raw_layout = payload["layout"]
        schema = StructType.fromJson(raw_layout["schema"])
        layout = TableSpec(
            schema,
            raw_layout["partition_by"],
            tuple(raw_layout["key"]),
            raw_layout["domains"],
        )
        return cls(**{**payload, "layout": layout, "folders": dict(payload["folders"])})


class Table:
    """A typed table stored in a directory. Constraint violations raise ``ConstraintError``.

    Writes take two options. ``batch`` commits a batch id together with the rows, so a restarted
    job can skip batches it has already applied. ``check_first`` validates the input before any
    file is written, which suits inputs that are cheap to read twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Directory(spark, path)
        self._manifests = self.folder / _MANIFEST_DIR
        self._newest_seen = 0

    def exists(self) -> bool:
        return self._newest() > 0

    @property
    def layout(self) -> TableSpec:
        return self._current().layout

    @property
    def last_batch(self) -> int:
        """The id of the last committed batch, or -1 if there is none."""
        return self._current().last_batch

    @property
    def has_upserts(self) -> bool:
        """Whether the data files may contain rows superseded by an upsert."""
        return bool(self._current().upserts)

    def partitions(self) -> list[PartitionValue]:
        """Return the complete partitions in ascending order, including empty ones."""
        if not self.exists():
            return []
        return sorted(value for value in self._current().folders if value is not None)

    def thinned_partitions(self) -> list[PartitionValue]:
        """Return partitions marked as having rows stored elsewhere. A rewrite clears the mark."""
        return self._current().thinned if self.exists() else []

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current version, listing only the directories of the given partitions."""
        current = self._current()
        return self._rows_in(current, current.folders_of(partitions))

    def latest_upsert(self, partitions: Iterable[PartitionValue]) -> DataFrame:
        """Return the rows the latest upsert wrote to these partitions. Requires ``has_upserts``.

        The result contains the upserted rows and, for each retracted key, a tombstone whose other
        columns are null. A key may have both. Merged upserts count as one.
        """
        current = self._current()
        latest = current.upserts[-1]
        data_dirs = [
            name
            for name in current.folders_of(partitions)
            if _get_write_dir(name) == latest
        ]
        return self._scan(current.layout, data_dirs).select(
            *current.layout.schema.names
        )

    def row_counts(self, column: str) -> DataFrame:
        """Return partial row counts per value of a column. The caller must sum ``count``.

        If it is the partition column and the table has no upserts, building and running this
        query under ``AGGREGATE_PUSHDOWN_CONF`` reads only Parquet footers.
        """
        current = self._current()
        if current.upserts or column != current.layout.partition_by:
            return self.read().groupBy(column).count()
        rows = self._scan(current.layout, current.folders_of())
        return rows.groupBy(_WRITE_ID_COLUMN, column).count().drop(_WRITE_ID_COLUMN)

    def create(self, layout: TableSpec, replace: bool = False) -> Table:
        """Create an empty table if none exists. With ``replace``, replace any existing table."""
        if replace or not self.exists():
            self._publish(self._emptied(layout))
        return self

    def overwrite(
        self,
        rows: DataFrame,
        layout: TableSpec | None = None,
        partitions: Iterable[PartitionValue] | None = None,
        batch: int | None = None,
        check_first: bool = False,
    ) -> Table:
        """Atomically replace the whole table with ``rows``.

        The layout is kept unless one is given. ``partitions`` lists the partitions the rows cover.
        """
        self._write(
            rows, self._emptied(layout or self.layout), partitions, batch, check_first
        )
        return self

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[PartitionValue],
        batch: int | None = None,
        check_first: bool = False,
        thinned: bool = False,
    ) -> Table:
        """Overwrite the given partitions with ``rows``, leaving other partitions unchanged."""
        current, partitions = self._current(), list(partitions)
        other_thinned = [value for value in current.thinned if value not in partitions]
        base = dataclasses.replace(
            current, thinned=other_thinned + partitions if thinned else other_thinned
        )
        self._write(rows, base, partitions, batch, check_first)
        return self

    def append(self, rows: DataFrame, batch: int | None = None) -> Table:
        """Append rows. Their keys must not duplicate existing keys."""
        self._write(rows, self._current(), None, batch, check_first=False)
        return self

    def upsert(
        self,
        rows: DataFrame,
        on: Sequence[str],
        withdrawn: DataFrame | None = None,
        batch: int | None = None,
    ) -> Table:
        """Upsert ``rows``, superseding all rows that match ``on`` without rewriting the rest.

        Keys in ``withdrawn`` have their stored rows deleted even if they have no replacement.
        ``on`` must be a subset of the key and include the partition column. Upserts are compacted
        periodically.
        """
        current, on = self._current(), list(on)
        layout = current.layout
        if layout.partition_by not in (None, *on) or not set(on) <= set(
            layout.key or on
        ):
            raise ValueError(
                f"{on} must lie in the key and include {layout.partition_by}"
            )
        if current.upserts and current.upsert_key != on:
            current = self.compact()._current()
        if current.name:
            # The catalog exposes whole directories, so registered tables cannot keep stale rows.
            affected_keys = rows.select(on).union(
                (rows if withdrawn is None else withdrawn).select(on)
            )
            merged_df = (
                self.read().join(affected_keys, on, "left_anti").unionByName(rows)
            )
            self._write(
                merged_df, self._cleared(current), None, batch, check_first=False
            )
            return self
        self._write(rows, current, None, batch, False, on, withdrawn)
        if len(current.upserts) + 1 >= UPSERTS_PER_COMPACTION:
            self._fold_upserts()
        return self

    def compact(self, rows: DataFrame | None = None) -> Table:
        """Rewrite the table from its contents or ``rows``, keeping partitions and constraints."""
        rows = self.read() if rows is None else rows
        self._write(rows, self._cleared(self._current()), None, None, check_first=False)
        return self

    def retain(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Table:
        """Rewrite the table with the rows selected by ``filter_fn``, which must not modify them.

        Filtering cannot violate a constraint, so the remaining rows are not revalidated.
        """
        base = self._cleared(self._current())
        self._write(
            filter_fn(self.read()), base, None, None, check_first=False, checked=True
        )
        return self

    def require_labels(self, domains: Domains) -> Table:
        """Validate existing rows against ``domains`` and enforce them on all future writes."""
        current = self._current()
        if not domains.keys() <= current.layout.domains.keys():
            enforce_constraints(self.read(), (), domains)
            merged_domains = {**current.layout.domains, **domains}
            layout = dataclasses.replace(current.layout, domains=merged_domains)
            self._publish(dataclasses.replace(current, layout=layout))
        return self

    def register(self, name: str) -> Table:
        """Register the table in the SQL catalog. Later writes keep the entry up to date."""
        layout = self.layout
        if (
            layout.partition_by
            and layout.schema[layout.partition_by].dataType == StringType()
        ):
            raise ValueError(
                "a table that is partitioned by text cannot be given a name"
            )
        if self.has_upserts:
            self.compact()
        previous_name = self._current().name
        self._publish(dataclasses.replace(self._current(), name=name))
        if previous_name not in (None, name):
            catalog.drop_view(self.spark, previous_name)
        return self

    def drop(self) -> list[str]:
        """Unregister the table, delete all its rows and return the result of ``free_space``."""
        current = self._current()
        if current.name:
            catalog.drop_view(self.spark, current.name)
        self._publish(_Manifest(current.layout, number=current.number))
        return self.free_space()

    def unused_folders(self, grace: timedelta = timedelta()) -> list[str]:
        """List directories of uncommitted writes and of data replaced more than ``grace`` ago.

        Replaced data is retained for active readers, so ``grace`` should cover the
        longest-running read.
        """
        manifest = self._current()
        cutoff = time.time() - grace.total_seconds()
        live_dirs = set(manifest.folders_of())
        while grace and manifest.number > 1 and manifest.published_at > cutoff:
            manifest = self._manifest(manifest.number - 1)
            live_dirs.update(manifest.folders_of())
        live_write_dirs = set(map(_get_write_dir, live_dirs))
        write_dirs = [
            name for name in self.folder.names() if name.startswith(_WRITE_PREFIX)
        ]
        unused_dirs = [
            write_dir for write_dir in write_dirs if write_dir not in live_write_dirs
        ]
        for write_dir in live_write_dirs - live_dirs:
            unused_dirs += {
                f"{write_dir}/{name}" for name in (self.folder / write_dir).names()
            } - live_dirs
        return sorted(f"{self.folder.path}/{name}" for name in unused_dirs)

    def free_space(self, grace: timedelta = timedelta()) -> list[str]:
        """Delete unused directories written by this process and return those from other runs.

        The library only deletes directories it created, so the caller is responsible for deleting
        the returned paths.
        """
        self._point_name(self._current())
        for path in self.unused_folders(grace):
            write_dir, _, partition_dir = path.removeprefix(
                f"{self.folder.path}/"
            ).partition("/")
            if owned_dir := _owned_write_dirs.get(f"{self.folder.path}/{write_dir}"):
                owned_dir.remove(partition_dir)
                if not partition_dir:
                    del _owned_write_dirs[owned_dir.path]
                    _pending_writes.discard(owned_dir.path)
        return self.unused_folders(grace)

    def discard_unfinished(self) -> None:
        """Delete this process's uncommitted writes to the table."""
        prefix = f"{self.folder.path}/{_WRITE_PREFIX}"
        for path in [
            path for path in _pending_writes.copy() if path.startswith(prefix)
        ]:
            _pending_writes.remove(path)
            _owned_write_dirs.pop(path).remove()

    def _write(
        self,
        rows: DataFrame,
        base: _Manifest,
        partitions: Iterable[PartitionValue] | None,
        batch: int | None,
        check_first: bool,
        upsert_key: list[str] | None = None,
        withdrawn: DataFrame | None = None,
        checked: bool = False,
    ) -> None:
        layout = base.layout
        rows = layout.conform(rows)
        if check_first:
            layout.check(rows)
        if withdrawn is not None:
            key_cols = (
                F.col(name).cast(layout.schema[name].dataType) for name in upsert_key
            )
            tombstones = withdrawn.select(*key_cols, F.lit(True).alias(_RETRACTED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self.discard_unfinished()
        cleared_partitions = {value: [] for value in partitions or ()}
        staging = ManagedDirectory(
            self.folder, f"{_WRITE_PREFIX}n{base.number + 1:09d}-"
        )
        _owned_write_dirs[staging.path] = staging
        _pending_writes.add(staging.path)
        manifest = dataclasses.replace(
            base,
            folders=base.folders | cleared_partitions,
            last_batch=base.last_batch if batch is None else batch,
            upserts=[*base.upserts, staging.name] if upsert_key else base.upserts,
            upsert_key=upsert_key or base.upsert_key,
        )
        try:
            staged_dirs = self._stage(rows, layout, staging)
            if partitions is not None and (
                unexpected := staged_dirs.keys() - cleared_partitions
            ):
                raise ConstraintError(
                    "partition", f"rows of other partitions offered: {unexpected}"
                )
            for value, name in staged_dirs.items():
                manifest.folders[value] = [*manifest.folders.get(value, []), name]
            if not (check_first or checked) and (layout.key or layout.domains):
                affected_dirs = (
                    list(staged_dirs.values())
                    if upsert_key
                    else manifest.folders_of(staged_dirs)
                )
                layout.check(self._rows_in(manifest, affected_dirs))
        except Exception:
            self.discard_unfinished()
            raise
        self._publish(manifest)

    def _fold_upserts(self) -> None:
        """Merge the upserts into one, or compact the table once they reach half its size.

        This bounds the cost of a full rewrite by the data written since the previous one.
        """
        current = self._current()
        all_dirs = current.folders_of()
        first_upsert = current.upserts[0]
        recent_dirs = [name for name in all_dirs if name >= first_upsert]
        sizes = [
            estimated_bytes(self._scan(current.layout, dirs))
            for dirs in (recent_dirs, all_dirs)
        ]
        if 2 * sizes[0] >= sizes[1]:
            self.compact()
            return
        base_dirs = {
            value: [name for name in names if name < first_upsert]
            for value, names in current.folders.items()
        }
        base = dataclasses.replace(current, folders=base_dirs, upserts=[])
        keys = (
            self._upserted_keys(current, recent_dirs).drop(_WRITE_ID_COLUMN).distinct()
        )
        self._write(
            self._rows_in(current, recent_dirs),
            base,
            None,
            None,
            False,
            base.upsert_key,
            keys,
        )

    @staticmethod
    def _stage(
        rows: DataFrame, layout: TableSpec, staging: ManagedDirectory
    ) -> dict[PartitionValue, str]:
        if not layout.partition_by:
            rows.write.parquet(staging.path)
            return {None: staging.name}
        writer = rows.write.options(**_PARTITION_WRITE_OPTIONS).partitionBy(
            layout.partition_by
        )
        with overriding(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
            writer.parquet(staging.path)
        return {
            layout.partition_of(name): f"{staging.name}/{name}"
            for name in staging.names()
        }

    def _rows_in(self, manifest: _Manifest, data_dirs: list[str]) -> DataFrame:
        """Read the directories, excluding tombstones and rows superseded by an upsert."""
        rows = self._scan(manifest.layout, data_dirs)
        write_dirs = set(map(_get_write_dir, data_dirs))
        if not write_dirs.isdisjoint(manifest.upserts):
            rows = rows.filter(F.col(_RETRACTED).isNull())
            if len(write_dirs) > 1:
                rows = self._without_replaced(rows, manifest, data_dirs)
        return rows.select(*manifest.layout.schema.names)

    def _without_replaced(
        self, rows: DataFrame, manifest: _Manifest, data_dirs: list[str]
    ) -> DataFrame:
        """Filter out rows superseded by a later upsert.

        If there are too many upserted keys to broadcast, only rows that may match are shuffled.
        """
        key = manifest.upsert_key
        write_dirs = sorted(map(_get_write_dir, data_dirs))
        newer_dirs = [
            name for name in data_dirs if _get_write_dir(name) != write_dirs[0]
        ]
        upserted_keys = self._upserted_keys(manifest, newer_dirs)
        later_keys = upserted_keys.toDF(
            *(f"_later_{name}" for name in upserted_keys.columns)
        )
        join_condition = [F.col(name) == F.col(f"_later_{name}") for name in key]
        join_condition.append(
            F.col(_WRITE_ID_COLUMN) < F.col(f"_later_{_WRITE_ID_COLUMN}")
        )
        if can_broadcast_keys(later_keys):
            return rows.join(F.broadcast(later_keys), join_condition, "left_anti")
        is_latest = F.col(_WRITE_ID_COLUMN) == write_dirs[-1].removeprefix(
            _WRITE_PREFIX
        )
        unmatched_df, candidates_df = split_by_key_filter(
            rows.filter(~is_latest), build_key_filter(upserted_keys, key), key
        )
        remaining_df = candidates_df.join(
            later_keys.hint("merge"), join_condition, "left_anti"
        )
        return unmatched_df.unionByName(remaining_df).unionByName(
            rows.filter(is_latest)
        )

    def _upserted_keys(self, manifest: _Manifest, data_dirs: list[str]) -> DataFrame:
        upsert_dirs = [
            name for name in data_dirs if _get_write_dir(name) in manifest.upserts
        ]
        return self._scan(manifest.layout, upsert_dirs).select(
            *manifest.upsert_key, _WRITE_ID_COLUMN
        )

    def _scan(self, layout: TableSpec, data_dirs: list[str]) -> DataFrame:
        schema = (
            StructType(list(layout.schema))
            .add(_RETRACTED, "boolean")
            .add(_WRITE_ID_COLUMN, "string")
        )
        if not data_dirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in data_dirs))

    def _newest(self) -> int:
        """Return the latest manifest version, or 0 if there is none.

        Streams create many manifests, so the version is cached to avoid listing them repeatedly.
        """
        if not self._newest_seen:
            versions = (int(name.partition(".")[0]) for name in self._manifests.names())
            self._newest_seen = max(versions, default=0)
        while self._manifests.has(_MANIFEST_NAME_FORMAT.format(self._newest_seen + 1)):
            self._newest_seen += 1
        return self._newest_seen

    def _current(self) -> _Manifest:
        version = self._newest()
        if not version:
            raise FileNotFoundError(f"there is no table in {self.folder.path}")
        return self._manifest(version)

    def _manifest(self, version: int) -> _Manifest:
        return _Manifest.from_json(
            self._manifests.read_text(_MANIFEST_NAME_FORMAT.format(version))
        )

    def _emptied(self, layout: TableSpec) -> _Manifest:
        name = self._current().name if self.exists() else None
        return _Manifest(layout, number=self._newest(), name=name)

    @staticmethod
    def _cleared(manifest: _Manifest) -> _Manifest:
        cleared_partitions = {value: [] for value in manifest.folders}
        return dataclasses.replace(manifest, folders=cleared_partitions, upserts=[])

    def _publish(self, manifest: _Manifest) -> None:
        version = manifest.number + 1
        next_manifest = dataclasses.replace(
            manifest, number=version, published_at=time.time()
        )
        # Past this point the commit may have succeeded even if an exception is raised.
        paths = (
            f"{self.folder.path}/{_get_write_dir(name)}"
            for name in next_manifest.folders_of()
        )
        _pending_writes.difference_update(paths)
        self._manifests.add_text(
            _MANIFEST_NAME_FORMAT.format(version), next_manifest.to_json()
        )
        self._point_name(next_manifest)

    def _point_name(self, manifest: _Manifest) -> None:
        if not manifest.name:
            return
        partitions_by_path = defaultdict(list)
        layout = manifest.layout
        for value, names in manifest.folders.items():
            for name in names:
                partitions_by_path[f"{self.folder.path}/{_get_write_dir(name)}"].append(
                    value
                )
        catalog.register_table_partitions(
            self.spark,
            manifest.name,
            layout.schema,
            layout.partition_by,
            partitions_by_path,
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = (
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in schema.toNullable()
    )
    return spark.range(0).select(*null_cols).limit(0)


def _get_write_dir(folder: str) -> str:
    return folder.partition("/")[0]
