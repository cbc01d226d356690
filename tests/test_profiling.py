"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from annals.basketball.model import PLAYER_SPEC
from annals.operators import profiling
from annals.plans.facts import store_sketches
from annals.queries import maintenance, quality
from annals.queries.inputs_sql import FLAT_PLAYERS, SEASONS
from tests.comparing import connect_duckdb
from tests.helpers import to_multiset
from tests.league import season, seasons


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_players_is_within_five_percent(spark, tables):
    exact_sql = """
        WITH known AS (
            SELECT DISTINCT country, season, player_name FROM player_seasons
            WHERE country || player_name IS NOT NULL AND season BETWEEN 1996 AND 2022)
        SELECT country, season, count(*), (
            SELECT count(DISTINCT player_name) FROM known e
            WHERE e.country = k.country AND e.season <= k.season)
        FROM known k GROUP BY country, season"""
    expected = {
        row[:2]: row[2:] for row in connect_duckdb(tables).sql(exact_sql).fetchall()
    }
    rows = quality.approx_players_to_date(spark, tables).collect()
    estimates = {row[:2]: row[2:] for row in rows}
    assert estimates == {
        key: pytest.approx(counts, rel=0.05) for key, counts in expected.items()
    }


def test_sketches_update_incrementally_with_new_and_duplicate_rows(spark, warehouse):
    store_sketches(warehouse, seasons(spark), PLAYER_SPEC, "country")
    keys = [("Ana", 2000), ("Ana", 2001), ("", 2001)]
    incremental_df = seasons(spark, [season(*key, 1.0) for key in keys])
    sketches = store_sketches(warehouse, incremental_df, PLAYER_SPEC, "country").read()
    estimates = profiling.estimate_cumulative_entities(
        sketches, "country", "season"
    ).filter("season >= 2000")
    assert to_multiset(estimates) == to_multiset([("X", 2000, 4, 6), ("X", 2001, 2, 7)])


def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
    spark, tables
):
    points_sql = (
        f"SELECT season, list(pts) FROM {SEASONS} WHERE pts IS NOT NULL GROUP BY season"
    )
    values = {
        year: np.array(points)
        for year, points in connect_duckdb(tables).sql(points_sql).fetchall()
    }
    rows = sorted(quality.approx_pts_quantiles(spark, tables).collect())
    assert [row[:2] for row in rows] == sorted(product(values, (25, 50, 75, 90, 95)))
    assert rows == sorted(rows, key=lambda row: (row.season, row.pts))
    for year, percentile, n_values, pts in rows:
        assert n_values == len(values[year]) and pts in values[year]
        assert 100 * (values[year] < pts).mean() <= percentile + 1
        assert 100 * (values[year] <= pts).mean() >= percentile - 1


def test_frequent_values_are_exactly_those_meeting_the_threshold(spark, tables):
    exact_sql = """
        SELECT name, value, count(*) FROM (UNPIVOT player_seasons ON player_name, college, country)
        GROUP BY name, value QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY name)"""
    assert to_multiset(quality.frequent_keys(spark, tables)) == to_multiset(
        connect_duckdb(tables).sql(exact_sql).fetchall()
    )


def test_frequent_value_is_found_among_nulls_and_unique_values(spark):
    row_id = F.col("id")
    value = F.when(row_id % 1_000 == 0, "hot").when(
        row_id % 10 == 0, row_id.cast("string")
    )
    null_string = F.lit(None).cast("string")
    df = spark.range(100_000).select(value.alias("name"), null_string.alias("void"))
    frequent_df = profiling.frequent_values(df, ["name", "void"], 0.01)
    assert to_multiset(frequent_df) == to_multiset([("name", "hot", 100)])


def test_sample_contains_all_rows_for_ten_percent_of_players(spark, medium_tables):
    sample_df = maintenance.player_sample(spark, medium_tables)
    all_rows = connect_duckdb(medium_tables).sql(
        f"SELECT {', '.join(sample_df.columns)} FROM {FLAT_PLAYERS}"
    )
    all_rows, sampled_rows = all_rows.fetchall(), to_multiset(sample_df)
    sampled_names = {row[0] for row in sampled_rows}
    n_names = len({row[0] for row in all_rows})
    assert sampled_rows == to_multiset(
        row for row in all_rows if row[0] in sampled_names
    )
    assert abs(len(sampled_names) - 0.1 * n_names) <= 1.2 * math.sqrt(n_names) + 1


def test_entity_sampling_is_deterministic_per_key(spark):
    full_sample = profiling.sample_entities(spark.range(2_000), ["id"], 0.1)
    subset_sample = profiling.sample_entities(
        spark.range(999, -1, -1, numPartitions=3), ["id"], 0.1
    )
    assert to_multiset(subset_sample) == to_multiset(full_sample.filter("id < 1000"))
