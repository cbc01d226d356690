"""Tests that every built-in query with an exact result matches its DuckDB reference SQL."""

from importlib import import_module

import pytest

from annals.cli import discover_queries
from annals.queries import dimension_loads, dimension_loads_sql, snapshot_reads
from tests.comparing import assert_equals_sql

QUERIES = discover_queries()

# These queries have no single correct result, so they are tested against their guarantees instead.
QUERIES_WITHOUT_SQL = {
    "approx_players_to_date",
    "approx_pts_quantiles",
    "frequent_keys",
    "namesake_split",
    "player_sample",
    "scd2_publish",
}
EXACT_QUERIES = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)
CORE_QUERIES = [
    "cumulative_backfill",
    "cumulate_full",
    "flatten_history",
    "first_vs_latest",
    "scd2_build",
    "scd2_incremental",
    "scd2_fact_lookup",
    "customer_tier_history",
]


def get_reference_sql(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_query_matches_sql_on_generated_tables(spark, small_tables, name):
    assert_equals_sql(
        QUERIES[name](spark, small_tables), small_tables, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_edge_cases_without_broadcasts(
    spark, odd_tables, as_on_a_cluster, name
):
    assert_equals_sql(
        QUERIES[name](spark, odd_tables), odd_tables, get_reference_sql(name)
    )


def test_published_dimension_has_unique_ids(spark, odd_tables):
    published_df = dimension_loads.scd2_publish(spark, odd_tables)
    sql = dimension_loads_sql.PUBLISHED_WITHOUT_IDS
    assert_equals_sql(published_df.drop("interval_id"), odd_tables, sql)
    assert (
        published_df.select("interval_id").dropna().distinct().count()
        == published_df.count()
    )


def test_current_state_is_sorted_by_name_in_byte_order(
    spark, odd_tables, as_on_a_cluster
):
    names = [
        row.player_name
        for row in snapshot_reads.current_state(spark, odd_tables).collect()
    ]
    assert names == sorted(names, key=str.encode)
