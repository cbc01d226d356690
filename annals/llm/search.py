"""Exact top-k inner-product search by branch and bound over columns (de Vries et al., 2002).

Vectors use a columnar layout, and scores are accumulated one block of dimensions at a time.
The contribution of the remaining dimensions is bounded by the product of the two residual norms,
so a candidate is pruned as soon as it cannot exceed a query's k-th best score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.llm.runtime import distribute_package

TILE_ROWS = 16_384
BLOCK_DIMENSIONS = 16

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2048
# Above this fraction of unpruned pairs, a matrix product is cheaper than gathering the pairs.
_COMPACTION_THRESHOLD = 1 / 16
_INT64_INFO = np.iinfo(np.int64)
_vectorized_isqrt = np.frompyfunc(math.isqrt, 1, 1)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or return null if any is null or non-finite."""

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    scaled = F.transform(vector, lambda value: F.floor(value.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), scaled)


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Rows with a null in the id or vector are
    dropped, and shorter vectors are zero-padded. Queries are deduplicated by id, keeping the
    lexicographically smallest vector; duplicate candidates are ranked separately. Scores are exact
    and clamped to the int64 range.

    Both inputs are split into blocks of about ``TILE_ROWS`` rows, and a task searches one pair of
    blocks at a time. Nothing is broadcast, so the query set can be as large as the candidate set.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_package(queries.sparkSession)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_rows, n_cols = (
        max(1, math.ceil(df.count() / TILE_ROWS)) for df in (queries, candidates)
    )
    tasks = min(
        n_rows * n_cols,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def tile(
        df: DataFrame, axis: str, n_blocks: int, other_axis: str, n_other: int
    ) -> DataFrame:
        # Salt with the partition id, which spreads duplicate rows and is stable across retries.
        block = F.pmod(F.hash("vec_id", F.spark_partition_id()), F.lit(n_blocks))
        other_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        replicated = df.withColumn(axis, block).withColumn(other_axis, other_blocks)
        return replicated.repartition(tasks, "row", "column")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_tile(query_block, candidate_block, k)

    hits = (
        tile(queries, "row", n_rows, "column", n_cols)
        .groupBy("row", "column")
        .cogroup(
            tile(candidates, "column", n_cols, "row", n_rows).groupBy("row", "column")
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _ColumnarVectors(NamedTuple):
    """Vectors in columnar layout. ``values[block, dimension, vector]`` holds the components, and
    ``rests[block, vector]`` is an upper bound on the residual norm over all later blocks.
    """

    values: np.ndarray
    rests: np.ndarray

    def part(self, start: int, size: int) -> _ColumnarVectors:
        return _ColumnarVectors(*(array[..., start : start + size] for array in self))


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block.

    Candidates are scanned in id order, so displacing an earlier one takes a strictly higher score.
    """
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vecs, candidate_vecs = _to_columnar(queries["vector"], candidates["vector"])
    results = [np.empty((3, 0), np.int64)]
    for query_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = query_vecs.part(query_start, _QUERY_BATCH_SIZE)
        cutoffs = np.full(batch.rests.shape[1], -math.inf, query_vecs.values.dtype)
        top_k, start = np.empty((3, 0), np.int64), 0
        while start < len(candidate_ids):
            size = min(max(start, 4 * k), _CANDIDATE_BATCH_SIZE)
            rows, columns, scores = _find_pairs_above_threshold(
                batch, candidate_vecs.part(start, size), cutoffs
            )
            hits = np.stack((rows, candidate_ids[start + columns], scores))
            non_self_hits = hits[:, hits[1] != query_ids[query_start + rows]]
            top_k = np.concatenate((top_k, non_self_hits), axis=1)
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            cutoffs[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k, start = top_k[:, ranks < k], start + size
        results.append(
            np.stack((query_ids[query_start + top_k[0]], top_k[1], top_k[2]))
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _find_pairs_above_threshold(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair above its query's cutoff."""
    blocks, sums = iter(range(len(queries.values))), 0
    for block in blocks:
        sums = sums + queries.values[block].T @ candidates.values[block]
        mask = (
            sums + np.outer(queries.rests[block], candidates.rests[block])
            > cutoffs[:, None]
        )
        if np.count_nonzero(mask) < _COMPACTION_THRESHOLD * mask.size:
            break
    (rows, columns), sums = np.nonzero(mask), sums[mask]
    for block in blocks:
        sums += (
            queries.values[block][:, rows] * candidates.values[block][:, columns]
        ).sum(axis=0)
        mask = (
            sums + queries.rests[block, rows] * candidates.rests[block, columns]
            > cutoffs[rows]
        )
        rows = rows[mask]
        columns = columns[mask]
        sums = sums[mask]
    return (
        rows,
        columns,
        np.clip(sums, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
    )


def _to_columnar(*arrays: pa.ChunkedArray) -> list[_ColumnarVectors]:
    """Convert vectors to columnar layout, sorting dimensions by weight so bounds tighten early.

    Doubles are exact while sums stay below 2^53. Larger inputs fall back to Python integers.
    """
    all_lengths = [pc.list_value_length(array).to_numpy() for array in arrays]
    n_blocks = math.ceil(
        max(lengths.max(initial=1) for lengths in all_lengths) / BLOCK_DIMENSIONS
    )
    matrices = []
    for array, lengths in zip(arrays, all_lengths, strict=True):
        matrix = np.zeros((len(lengths), n_blocks * BLOCK_DIMENSIONS), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
            array
        ).to_numpy()
        matrices.append(matrix)
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    order = np.argsort(
        -math.prod(squared.sum(axis=0) for squared in squares), kind="stable"
    )
    fits_float64 = all(
        squared.sum(axis=1).max(initial=0) < 2**50 for squared in squares
    )
    columnar = []
    for matrix in matrices:
        values = matrix.T[order].astype(np.float64 if fits_float64 else object)
        values = values.reshape(n_blocks, BLOCK_DIMENSIONS, len(matrix))
        block_norms_sq = (values * values).sum(axis=1)
        residual_sq = block_norms_sq.sum(axis=0) - np.cumsum(block_norms_sq, axis=0)
        roots = (
            np.floor(np.sqrt(residual_sq))
            if fits_float64
            else _vectorized_isqrt(residual_sq)
        )
        columnar.append(_ColumnarVectors(values, roots + (roots * roots < residual_sq)))
    return columnar


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
