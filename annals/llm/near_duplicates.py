"""Near-duplicate detection using HyperMinHash LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes that share a band form a bucket, which is split into *tiles* of bounded size. Within a
   tile, the sketches prune most pairs. Text is shuffled only for nodes in a candidate pair, and
   each tile returns a spanning forest of the edges verified against the full shingle sets.
3. This resolves small buckets and connects most of a large near-duplicate group. In multi-tile
   buckets, nodes with too many unique shingles to match any other node are pruned, which empties
   buckets formed only by shared boilerplate.
4. The remaining nodes outside a bucket's largest group are compared with all others, tile by tile.
   Every candidate pair that could still add an edge is checked, and none is materialized as a row.

Joins on a bucket, a group or a duplicate row are salted for hot keys, so any of them may hold a
large fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from annals.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    split_batches_by_bytes,
    rebatch_by_key,
)
from annals.llm.hyperminhash import (
    REGISTERS,
    SimilarityConfig,
    band_keys,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from annals.llm.runtime import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    Columns,
    join_on_key,
    to_keyed_rows,
    map_batches,
    row_key,
    select_texts,
)
from annals.operators.graph import connected_components
from annals.operators.skew import find_hot_keys, lookup_join
from annals.session import overriding
from annals.sources.scratch import ScratchSpace, materialize

TILE_NODES = 256

_PAIRS_AT_ONCE = 1 << 15
_SKETCHES = (
    "key bigint, doc_id bigint, n_shingles bigint, digest binary, registers binary"
)
_SEATS = "tile bigint, band int, node bigint, label bigint, part bigint"
_SEAT_COLUMNS = ["tile", "band", "node", "label", "part"]


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the
    document with that id. A text that is null or has no words matches nothing. Null ids sort
    last, ties on the smallest id are broken by a hash, and duplicate rows get the same result.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    texts = texts.withColumn("key", row_key(texts))
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    with overriding(spark, SHUFFLE_CLEANUP_CONF), ScratchSpace(spark) as scratch:
        sketches = scratch.keep(
            map_batches(texts, partial(_compute_sketches, similarity), _SKETCHES)
        )
        nodes = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("key").alias("node"), F.min(sort_key).alias("first"))
        )
        labels = _label_nodes(
            nodes, _deduplicate_hot_rows(texts, sketches, scratch), similarity, scratch
        )
        labelled = scratch.keep(
            _with_labels(nodes.select("digest", "node", "first"), labels)
        )
        representatives = labelled.groupBy("label").agg(
            F.count("*").alias("size"), F.min("first").alias("keeper")
        )
        by_digest = _join_groups(labelled, scratch.keep(representatives), "label")
        by_digest = scratch.keep(by_digest.select("digest", "keeper"))
        representative = F.coalesce("keeper", sort_key)
        groups = lookup_join(sketches.drop("registers"), by_digest, ["digest"]).select(
            "doc_id",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            (representative["key"] == F.col("key")).alias("kept"),
            "key",
        )
        return materialize(groups)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged copy of the row with the smallest id in each group."""
    key_counts = (
        group_near_duplicates(documents, similarity).groupBy("key", "kept").count()
    )
    duplicates = materialize(key_counts.filter("NOT kept OR count > 1"))
    keyed_rows = to_keyed_rows(documents)
    hot_keys = find_hot_keys(duplicates, ["key"], F.col("count"))
    deduped = join_on_key(keyed_rows, duplicates.select("key"), "left_anti", hot_keys)
    repeated_keys = duplicates.filter("kept").select("key")
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            join_on_key(
                keyed_rows, repeated_keys, "left_semi", hot_keys
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _deduplicate_hot_rows(
    texts: DataFrame, sketches: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate heavily repeated rows before they can skew a shuffle."""
    hot_keys = scratch.keep(find_hot_keys(sketches, ["key"]).toDF("hash", "slices"))
    if hot_keys.isEmpty():
        return texts
    is_hot = F.xxhash64("key") == F.col("hash")
    cold_rows, hot_rows = (
        texts.join(F.broadcast(hot_keys), is_hot, how) for how in ("anti", "semi")
    )
    return cold_rows.union(hot_rows.dropDuplicates(["key"]))


def _join_groups(rows: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Join each row to its group, salting the keys of groups with a large ``size``."""
    hot_keys = find_hot_keys(
        groups.filter(F.col("size") > 1), [join_key], F.col("size")
    )
    return lookup_join(rows, groups, [join_key], "inner", hot_keys)


def _label_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each matched ``node`` with the ``label`` of its connected component."""
    sketches = nodes.select("node", "n_shingles", "registers")
    banded = map_batches(
        sketches, partial(_band, similarity), "bucket bigint, band int, node bigint"
    )
    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    bucket_sizes = scratch.keep(bucket_sizes.filter("size > 1"))
    members = scratch.keep(_join_groups(banded, bucket_sizes, "bucket"))
    leaders = bucket_sizes.filter(F.col("size") > TILE_NODES).withColumnRenamed(
        "leader", "node"
    )
    hot_nodes = find_hot_keys(leaders, ["node"], _tile_count(F.col("size")))
    node_data = scratch.keep(
        sketches.join(members.select("node").distinct(), "node")
        .join(texts.select(F.col("key").alias("node"), "text"), "node")
        .dropDuplicates(["node"])
    )

    def join_and_partition(assignments: DataFrame, lookup: DataFrame) -> DataFrame:
        joined = lookup_join(assignments, lookup, ["node"], "inner", hot_nodes)
        return joined.repartition("tile").sortWithinPartitions("tile", "node")

    def find_edges(assignments: DataFrame) -> DataFrame:
        prefilter = partial(_filter_candidates, similarity)
        candidates = map_batches(
            join_and_partition(assignments, node_data.drop("text")), prefilter, _SEATS
        )
        verify = partial(_verify_candidates, similarity)
        schema = "label bigint, other bigint"
        return scratch.keep(
            map_batches(join_and_partition(candidates, node_data), verify, schema)
        )

    def label_components(edges: DataFrame) -> DataFrame:
        components = connected_components(edges, "label", "other", ordered_passes=3)
        return scratch.keep(components.select("node", F.col("least").alias("label")))

    labels = label_components(find_edges(_assign_initial_tiles(members)))
    large_bucket_members = members.filter(F.col("size") > TILE_NODES)
    if large_bucket_members.isEmpty():
        return labels
    unmatchable = _find_unmatchable_nodes(
        node_data.join(large_bucket_members, "node", "left_semi"), similarity
    )
    matchable = scratch.keep(
        _with_labels(
            large_bucket_members.join(unmatchable, "node", "left_anti"), labels
        )
    )
    new_edges = find_edges(_remaining_seats(matchable, scratch))
    return labels if new_edges.isEmpty() else label_components(new_edges.union(labels))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Distribute a bucket's nodes across tiles, replicating its leader to each to connect them."""
    n_tiles = _tile_count(F.col("size"))
    all_tiles = F.sequence(F.lit(0), n_tiles - 1)
    own_tile = F.array(F.pmod("node", n_tiles))
    tile_numbers = F.when(F.col("node") == F.col("leader"), all_tiles).otherwise(
        own_tile
    )
    columns = {
        "tile": F.xxhash64("bucket", "number"),
        "label": members.node,
        "part": members.node,
    }
    assignments = members.withColumn("number", F.explode(tile_numbers)).withColumns(
        columns
    )
    return assignments.select(_SEAT_COLUMNS)


def _find_unmatchable_nodes(
    node_data: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share too few shingles with all other nodes combined to match any one."""
    schema = "shingle bigint, node bigint, n_shingles bigint"
    texts = node_data.select("node", "n_shingles", "text")
    owner_aggs = [F.min(name).alias(name) for name in ("node", "n_shingles")]
    n_shared = F.col("n_shingles") - F.col("count")
    return (
        map_batches(texts, partial(_find_shingle_owners, similarity), schema)
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), *owner_aggs)
        .filter("holders = 1 AND node IS NOT NULL")
        .groupBy("node", "n_shingles")
        .count()
        .filter(100 * n_shared < similarity.percent * F.col("n_shingles"))
    )


def _remaining_seats(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build the tile assignments for the second pass.

    Each bucket is split into parts, and each part outside its largest group shares a tile with
    every part.
    """
    largest = F.max(F.struct("count", "label"))
    group_sizes = members.groupBy("bucket", "label").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        largest["label"].alias("major"),
        largest["count"].alias("settled"),
    )
    unresolved_buckets = scratch.keep(bucket_stats.filter("settled < size"))
    n_unresolved_parts = _tile_count(F.col("size") - F.col("settled"))
    n_resolved_parts = _tile_count(F.col("settled"))
    is_unresolved = F.col("label") != F.col("major")
    part = F.when(is_unresolved, F.pmod("node", n_unresolved_parts))
    part = part.otherwise(n_unresolved_parts + F.pmod("node", n_resolved_parts))
    n_paired_parts = n_unresolved_parts + F.when(
        is_unresolved, n_resolved_parts
    ).otherwise(0)
    assignments = (
        _join_groups(members.drop("size"), unresolved_buckets, "bucket")
        .withColumn("part", part)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_parts - 1)))
    )
    columns = {
        "tile": F.xxhash64(
            "bucket", F.least("part", "partner"), F.greatest("part", "partner")
        ),
        "part": F.when(
            assignments.part == assignments.partner, assignments.node
        ).otherwise(assignments.part),
    }
    return assignments.withColumns(columns).select(_SEAT_COLUMNS)


def _tile_count(n_nodes: Column) -> Column:
    return F.ceil(n_nodes / TILE_NODES)


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        sets = shingle_sets(batch["text"], similarity.words)
        yield {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "registers": [row.tobytes() for row in sketch(sets)],
        }


def _band(similarity: SimilarityConfig, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, "registers"):
        keys = band_keys(_decode_registers(batch), similarity.band_width)
        rows, bands = np.indices(keys.shape).reshape(2, -1)
        yield {"bucket": keys.ravel(), "band": bands, "node": batch["node"].take(rows)}


def _find_shingle_owners(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Yield each distinct shingle in a batch with its node, or null if several nodes share it."""
    for batch in split_batches_by_bytes(batches):
        shingles = np.concatenate(shingle_sets(batch["text"], similarity.words))
        shingles, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        owners = np.repeat(np.arange(len(batch)), batch["n_shingles"])
        sole_owners = batch.select(["node", "n_shingles"]).take(
            pa.array(owners[first_idx], mask=counts > 1)
        )
        yield {
            "shingle": shingles.view(np.int64),
            **dict(zip(sole_owners.column_names, sole_owners.columns)),
        }


def _filter_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Keep the tile assignments that belong to at least one candidate pair."""
    for assignments in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(assignments), bool)
        for left, right in _find_candidate_pairs(assignments, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield {name: assignments[name].filter(is_candidate) for name in _SEAT_COLUMNS}


def _verify_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Yield an edge from each label to the smallest label reachable through verified pairs."""
    for assignments in rebatch_by_key(split_batches_by_bytes(batches), "tile"):
        sets, sizes = (
            shingle_sets(assignments["text"], similarity.words),
            assignments["n_shingles"].to_numpy(),
        )
        labels, label_idx = np.unique(
            assignments["label"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(labels))
        for left, right in _find_candidate_pairs(assignments, similarity):
            left_rows, starts = np.unique(left, return_index=True)
            for row, candidates in zip(
                left_rows.tolist(), np.split(right, starts)[1:], strict=True
            ):
                candidates = candidates[
                    roots[label_idx[candidates]] != roots[label_idx[row]]
                ]
                if not len(candidates):
                    continue
                intersection = _count_shared_shingles(
                    sets[row], [sets[candidate] for candidate in candidates]
                )
                union = sizes[row] + sizes[candidates] - intersection
                matched_rows = np.append(
                    candidates[100 * intersection >= similarity.percent * union], row
                )
                matched_roots = roots[label_idx[matched_rows]]
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield {"label": labels[non_roots], "other": labels[roots[non_roots]]}


def _find_candidate_pairs(
    assignments: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of candidate pairs in the same tile but different parts and groups.

    A pair is considered only in its first matching band, to avoid repeated comparisons.
    """
    tiles, bands, labels, parts, sizes = (
        assignments[name].to_numpy()
        for name in ("tile", "band", "label", "part", "n_shingles")
    )
    registers = _decode_registers(assignments)
    rows = np.arange(len(assignments))
    keys = band_keys(registers, similarity.band_width)
    pair_counts = np.searchsorted(tiles, tiles, "right") - rows - 1
    for chunk in chunk_by_size(pair_counts, _PAIRS_AT_ONCE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        pair_sizes = sizes[left], sizes[right]
        mask = 100 * np.minimum(*pair_sizes) >= similarity.percent * np.maximum(
            *pair_sizes
        )
        mask &= (labels[left] != labels[right]) & (parts[left] != parts[right])
        left, right = left[mask], right[mask]
        mask = (keys[left] == keys[right]).argmax(axis=1) == bands[left]
        left, right = left[mask], right[mask]
        estimates = estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        mask = estimates >= similarity.least_estimate
        yield left[mask], right[mask]


def _count_shared_shingles(
    shingles: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of a sorted shingle set with each of the other sets."""
    other_shingles = np.concatenate(other_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles
    )
    starts = sizes_to_offsets(np.array([len(other) for other in other_sets]))[:-1]
    return np.add.reduceat(is_shared, starts, dtype=np.int64)


def _decode_registers(batch: pa.RecordBatch) -> np.ndarray:
    return to_byte_buffer(batch["registers"])[0].view("<u2").reshape(-1, REGISTERS)
