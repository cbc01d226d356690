"""Exact substring deduplication using a logarithmic number of suffix arrays.

Each new batch of documents gets a sparse suffix array, which is merge-scanned against the existing
arrays to find suffixes with the same prefix. It is then added as a level, and levels with equal
batch counts are merged like carries in a binary counter (the Bentley-Saxe method). After ``n``
batches there are at most ``log2(n) + 1`` arrays, which also bounds the rewrites per suffix.

Each array is a Parquet table, bucketed and sorted by the leading bytes of its suffixes. Scans and
merges therefore run bucket by bucket, and a suffix is shuffled only on ingestion. A text block
contributes at most one entry per prefix, which keeps even very common prefixes from causing skew.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annals.llm import suffixes
from annals.llm.runtime import SHUFFLE_CLEANUP_CONF, map_batches, select_texts
from annals.session import overriding
from annals.sources.folders import Directory, ManagedDirectory
from annals.sources.scratch import ScratchSpace, materialize, create_shared_directory

BLOCK_BYTES = 1 << 20
COMMON_PREFIX_COPIES = 500
MAX_CONTEXTS_PER_TASK = 100_000

_SPARK_CONF = {
    **SHUFFLE_CLEANUP_CONF,
    "spark.sql.parquet.compression.codec": "zstd",
    # Force bucketed scans and reuse their sort order, in merges as well as in joins.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class _IndexManifest:
    """Index settings and directory names. ``levels`` is ordered from largest to smallest."""

    min_length: int
    buckets: int
    next_block: int = 0
    blocks: list[str] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)
    levels: list[str] = field(default_factory=list)


class SuffixIndex:
    """An incremental index of repeated substrings of ``min_length`` bytes in a corpus. It is
    persisted in a shared directory, can be reopened, and supports one writer at a time.

    A batch is committed only after all its tables are written, so a failed ``add`` can be retried.
    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 200,
        buckets: int | None = None,
    ) -> None:
        if min_length < suffixes.PREFIX_BYTES:
            raise ValueError(f"min_length must be at least {suffixes.PREFIX_BYTES}")
        self._spark = spark
        self._folder = Directory(spark, path)
        self._versions = self._folder / "versions"
        self._own_levels: dict[str, ManagedDirectory] = {}
        if names := self._versions.names():
            self._contents = _IndexManifest(
                **json.loads(self._versions.read_text(names[-1]))
            )
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._contents = _IndexManifest(min_length, buckets)
        if self._contents.min_length != min_length:
            raise ValueError(
                f"this index was made for {self._contents.min_length} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each suffix array, largest first."""
        batches = len(self._contents.blocks)
        return [
            1 << bit
            for bit in reversed(range(batches.bit_length()))
            if batches >> bit & 1
        ]

    def add(self, documents: DataFrame) -> None:
        """Index a batch and record prefix matches within it and against earlier batches."""
        current = self._contents
        with overriding(self._spark, _SPARK_CONF):
            blocks_dir = self._write_blocks(documents)
            blocks = self._read_blocks([blocks_dir])
            sort = partial(suffixes.sort_suffixes, current.min_length)
            entries = map_batches(blocks, sort, suffixes.SUFFIX_SCHEMA)
            new_level = self._write_level(
                entries.repartition(current.buckets, "prefix")
            )
            matches_dir = self._merge_scan(new_level)
            levels, sizes, size = list(current.levels), self.level_sizes, 1
            while sizes and sizes.pop() == size:
                new_level, size = self._merge(levels.pop(), new_level), 2 * size
            last_block = blocks.agg(F.max("block")).first()[0]
        updated = replace(
            current,
            next_block=current.next_block if last_block is None else last_block + 1,
            blocks=[*current.blocks, blocks_dir],
            matches=[*current.matches, matches_dir],
            levels=[*levels, new_level],
        )
        self._versions.add_text(
            f"{len(updated.blocks):012d}.json", json.dumps(asdict(updated))
        )
        self._contents = updated
        for name in self._own_levels.keys() - updated.levels:
            self._own_levels.pop(name).remove()

    def without_repeats(self) -> DataFrame:
        """Return all indexed documents without repeated substrings. See ``remove_repeats``."""
        blocks = self._read_blocks(self._contents.blocks)
        with overriding(self._spark, _SPARK_CONF), ScratchSpace(self._spark) as scratch:
            spans = self._repeated_spans(blocks, scratch)
            span_lists = F.collect_list(F.struct("start", "end")).alias("spans")
            spans_by_block = materialize(spans.groupBy("block").agg(span_lists))
        joined = blocks.join(spans_by_block.hint("shuffle_hash"), "block", "left")
        joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
        return map_batches(joined, suffixes.remove_spans, suffixes.DEDUP_RESULT_SCHEMA)

    def _merge_scan(self, new_level: str) -> str:
        new = self._read_level(new_level)
        prefix_count = F.sum("copies").over(Window.partitionBy("prefix"))
        match_dfs = [
            new.withColumn("alike", prefix_count).filter("alike > 1").drop("alike")
        ]
        for old in map(self._read_level, self._contents.levels):
            match_dfs.append(old.join(new.hint("merge"), "prefix", "left_semi"))
            match_dfs.append(new.join(old.hint("merge"), "prefix", "left_semi"))
        directory = ManagedDirectory(self._folder, "matches-")
        matches = reduce(DataFrame.union, match_dfs).withColumn(
            "prefix", F.xxhash64("prefix")
        )
        matches.write.parquet(directory.path)
        return directory.name

    def _merge(self, *names: str) -> str:
        # Spark preserves bucketing across a union only for row-based inputs, hence the filter.
        older, newer = (self._read_level(name).filter("copies > 0") for name in names)
        return self._write_level(older.union(newer))

    def _matched_positions(self) -> DataFrame:
        """Collect matched ``positions`` per block, with a separate row for ``common`` prefixes."""
        schema = "prefix bigint, block bigint, position int, copies int"
        matches = (
            self._read(schema, self._contents.matches).repartition("prefix").distinct()
        )
        is_common = (
            F.sum("copies").over(Window.partitionBy("prefix")) > COMMON_PREFIX_COPIES
        )
        return (
            matches.withColumn("common", is_common)
            .groupBy("block", "common")
            .agg(F.collect_list("position").alias("positions"))
        )

    def _repeated_spans(self, blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Find repeated spans, comparing the contexts of each uncommon prefix in a single task.

        Contexts of common prefixes are partitioned on a longer key to reduce boilerplate skew.
        Groups that are still too large for one task fall back to counting sliding windows.
        """
        length = self._contents.min_length
        matched = scratch.keep(self._matched_positions())

        def extract_contexts(positions: DataFrame) -> DataFrame:
            joined = blocks.drop("doc_ids").join(
                positions.hint("shuffle_hash"), "block"
            )
            return map_batches(
                joined, partial(suffixes.cut_contexts, length), suffixes.CONTEXT_SCHEMA
            )

        splits = scratch.keep(
            _split_contexts(extract_contexts(matched.filter("common")), length)
        )
        route_counts = splits.groupBy("route").count()
        hot_routes = scratch.keep(
            route_counts.filter(F.col("count") > MAX_CONTEXTS_PER_TASK)
        )
        routed = extract_contexts(matched.filter("NOT common")).unionByName(
            splits.join(hot_routes, "route", "left_anti")
        )
        routed = routed.repartition("route").sortWithinPartitions("route")
        spans = map_batches(
            routed, partial(suffixes.compare_contexts, length), suffixes.SPAN_SCHEMA
        )
        if hot_routes.isEmpty():
            return spans
        hot_contexts = splits.join(hot_routes, "route", "left_semi")
        return spans.union(_find_repeated_spans(hot_contexts, length, scratch))

    def _write_blocks(self, documents: DataFrame) -> str:
        pack = partial(suffixes.pack_blocks, BLOCK_BYTES)
        blocks = map_batches(select_texts(documents), pack, suffixes.BLOCK_SCHEMA)
        block_id = F.monotonically_increasing_id() + self._contents.next_block
        directory = ManagedDirectory(self._folder, "blocks-")
        blocks.withColumn("block", block_id).write.parquet(
            directory.path, compression="none"
        )
        return directory.name

    def _read_blocks(self, names: list[str]) -> DataFrame:
        return self._read(f"block bigint, {suffixes.BLOCK_SCHEMA}", names)

    def _read(self, schema: str, names: list[str]) -> DataFrame:
        paths = [(self._folder / name).path for name in names]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write_level(self, entries: DataFrame) -> str:
        """Write a level through a short-lived table, since Spark bucketing requires the catalog."""
        directory = ManagedDirectory(self._folder, "level-")
        table = f"suffixes_{uuid.uuid4().hex}"
        self._own_levels[directory.name] = directory
        writer = entries.write.bucketBy(self._contents.buckets, "prefix").sortBy(
            "prefix"
        )
        writer.saveAsTable(table, format="parquet", path=directory.uri)
        self._spark.sql(f"DROP TABLE {table}")
        return directory.name

    def _read_level(self, name: str) -> DataFrame:
        table = f"suffixes_{uuid.uuid4().hex}"
        location = (self._folder / name).uri.replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({suffixes.SUFFIX_SCHEMA}) USING parquet CLUSTERED BY (prefix) "
            f"SORTED BY (prefix) INTO {self._contents.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def remove_repeats(
    documents: DataFrame, min_length: int = 200, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns each row's ``doc_id``, UTF-8 size ``n_bytes``, ``n_removed``, the maximal ``removed``
    spans (``start``, exclusive ``end``) and the ``kept`` bytes, which may split a multibyte
    character. All occurrences are removed, including overlapping ones and repeats within a
    document. Matches never cross document boundaries. A null text is treated as empty, and
    duplicate rows count as repeats of each other.

    The input is added to a new ``SuffixIndex`` in ``batches`` parts; the batch count does not
    affect the result.
    """
    spark = documents.sparkSession
    index = SuffixIndex(
        spark, create_shared_directory(spark, "suffixes").path, min_length
    )
    for batch in range(batches):
        index.add(
            documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        )
    return index.without_repeats()


def _split_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Split each context into windows that start far before the anchor and those that start near.

    The windows in a split share over half their bytes, which are hashed into the new ``route`` key.
    """
    half = (length - suffixes.PREFIX_BYTES + 1) // 2
    lead = F.col("lead")
    last = F.length("context") - length

    def make_split(first: Column, final: Column, shared: Column) -> Column:
        return F.struct(
            first.alias("first"), final.alias("final"), shared.alias("shared")
        )

    far = make_split(
        F.lit(0),
        F.least(last, lead - half),
        _slice_context(lead - half, half + suffixes.PREFIX_BYTES),
    )
    near = make_split(
        F.greatest(F.lit(0), lead - half + 1), last, _slice_context(lead, length - half)
    )
    first = F.col("first")
    return (
        contexts.select("*", F.inline(F.array(far, near)))
        .filter("first <= final")
        .select(
            F.xxhash64("shared").alias("route"),
            _slice_context(first, F.col("final") - first + length).alias("context"),
            (lead - first).alias("lead"),
            "block",
            F.transform("starts", lambda start: start + first).alias("starts"),
        )
    )


def _find_repeated_spans(
    contexts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Find repeated spans in any number of contexts, exploding each distinct context only once."""
    shifts = F.explode(F.sequence(F.lit(0), F.length("context") - length))
    windows = (
        scratch.keep(
            contexts.groupBy("context").agg(F.sum(F.size("starts")).alias("copies"))
        )
        .select("*", _digest(F.col("context")).alias("whole"))
        .withColumn("shift", shifts)
        .select(
            "whole",
            "shift",
            "copies",
            _digest(_slice_context(F.col("shift"), length)).alias("own"),
        )
    )
    counts = windows.groupBy("own").agg(F.sum("copies").alias("copies"))
    extents = scratch.keep(
        windows.join(scratch.keep(counts.filter("copies > 1")), "own", "left_semi")
        .groupBy("whole")
        .agg(F.min("shift").alias("low"), (F.max("shift") + length).alias("high"))
    )
    occurrences = contexts.select(
        _digest(F.col("context")).alias("whole"), "block", "starts"
    )
    occurrences = occurrences.join(extents, "whole").withColumn(
        "first", F.explode("starts")
    )
    return occurrences.selectExpr(
        "block", "first + low AS start", "first + high AS end"
    )


def _slice_context(offset: Column, size: Column | int) -> Column:
    return F.substring("context", offset + 1, F.lit(size))


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)
