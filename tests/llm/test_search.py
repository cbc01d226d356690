import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from annals.llm.search import quantize, search_tile, top_k_inner_products
from tests.helpers import to_multiset, create_df
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def generate_random_vectors(count, dimensions, max_abs):
    values = np.random.default_rng(max_abs).integers(
        -max_abs, max_abs + 1, (count, dimensions)
    )
    return list(enumerate(values.tolist()))


@pytest.mark.parametrize("reach", [0, 1, 500, 2**28])
def test_pruning_preserves_neighbours_and_ties(reach):
    rows = generate_random_vectors(1_500, 70, reach)
    table = pa.table(list(zip(*rows)), ["vec_id", "vector"])
    actual = search_tile(table[:5], table[::-1], k=4).to_pylist()
    expected = [
        (query_id, *rest) for query_id, _, *rest in plain.find_top_k(rows[:5], rows, 4)
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_tiled_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("annals.llm.search.TILE_ROWS", 16)
    rows = generate_random_vectors(60, 20, 3) + [
        (vec_id, [3] * 20) for vec_id in range(60, 90)
    ]
    result_df = top_k_inner_products(
        create_vectors_df(spark, rows[::2]), create_vectors_df(spark, rows), k=10
    )
    assert to_multiset(result_df) == to_multiset(plain.find_top_k(rows[::2], rows, 10))


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, []), (3, [-5]), (4, [1, 1, 9])]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [7, 7])]
    )
    result_df = top_k_inner_products(vectors_df, vectors_df, 10)
    assert to_multiset(result_df) == to_multiset(
        plain.find_top_k(valid_rows, [*valid_rows, valid_rows[0]], 10)
    )
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert top_k_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()
    overflow_df = create_vectors_df(spark, [(1, [2**62]), (2, [2**62])])
    assert to_multiset(
        top_k_inner_products(overflow_df, overflow_df, 1).select("score")
    ) == {(2**63 - 1,): 2}


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    vectors_df = create_df(spark, [(vector,) for vector in vectors], "x array<float>")
    actual = [row[0] for row in vectors_df.select(quantize(F.col("x"), 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None]
