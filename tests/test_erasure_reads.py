"""Test that erasure deletes exactly the requested rows, using one lookup scan and one rewrite scan."""

import pytest

from annals.basketball.model import PLAYER_SPEC
from annals.plans.erasure import erase_entities
from annals.plans.facts import store_raw_facts, store_facts
from annals.session import overriding
from annals.sources.tables import AGGREGATE_PUSHDOWN_CONF
from tests.helpers import to_multiset, create_df
from tests.league import season, seasons
from tests.traffic import N_PLAYERS, traffic

# At this threshold, ERASED_KEYS is too large to broadcast.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "6k"}
ERASED_KEYS = [(f"Gone {i}",) for i in range(300)]

CAREERS = [
    season(f"P{i}", year, 5.0) for i in range(N_PLAYERS) for year in (1996, 1997, 1998)
]
EDGE_CASE_ROWS = [
    season(None, 1996, 1.0),
    season("", None, None),
    *[season("Twin", 1997, 2.0)] * 12,
]
ROWS_TO_ERASE = [season("Gone 1", None, 1.0), *[season("Gone 2", 1996, 2.0)] * 12]


def run_erasure(warehouse):
    erase_entities(
        warehouse,
        create_df(warehouse.spark, ERASED_KEYS, "player_name string"),
        PLAYER_SPEC.keys,
    )


def test_erasure_with_large_key_list_scans_table_twice(spark, warehouse):
    table = store_raw_facts(
        warehouse, seasons(spark, CAREERS + EDGE_CASE_ROWS + ROWS_TO_ERASE), PLAYER_SPEC
    )
    with overriding(spark, LOW_BROADCAST_THRESHOLD_CONF), traffic(spark) as metrics:
        run_erasure(warehouse)
    assert to_multiset(table.read()) == to_multiset(CAREERS + EDGE_CASE_ROWS)
    assert metrics.rows_read < 2.5 * len(CAREERS)


@pytest.mark.parametrize("n_spared", [3, 1500])
def test_bloom_filter_false_positives_are_not_erased(
    spark, warehouse, monkeypatch, n_spared
):
    monkeypatch.setattr("annals.operators.sieve.SIEVE_WORDS", 1)
    monkeypatch.setattr("annals.operators.skew.ROWS_PER_SLICE", 5)
    retained_rows = CAREERS[:n_spared] + EDGE_CASE_ROWS
    table = store_raw_facts(
        warehouse, seasons(spark, retained_rows + ROWS_TO_ERASE), PLAYER_SPEC
    )
    unaffected_table = store_facts(warehouse, seasons(spark, CAREERS[:3]), PLAYER_SPEC)
    files_before = set(unaffected_table.read().inputFiles())
    with overriding(spark, LOW_BROADCAST_THRESHOLD_CONF):
        run_erasure(warehouse)
    assert to_multiset(table.read()) == to_multiset(retained_rows)
    assert set(unaffected_table.read().inputFiles()) == files_before


def count_rows_by(table, column):
    with overriding(table.spark, AGGREGATE_PUSHDOWN_CONF):
        return dict(table.row_counts(column).groupBy(column).sum("count").collect())


def test_partition_row_counts_avoid_full_scan(spark, warehouse):
    table = store_raw_facts(warehouse, seasons(spark, []), PLAYER_SPEC)
    assert count_rows_by(table, "season") == {}
    table.append(seasons(spark, CAREERS)).append(seasons(spark, EDGE_CASE_ROWS))
    with traffic(spark) as metrics:
        counts = count_rows_by(table, "season")
    assert counts == {
        None: 1,
        1996: N_PLAYERS + 1,
        1997: N_PLAYERS + 12,
        1998: N_PLAYERS,
    }
    assert metrics.rows_read < N_PLAYERS / 4


def test_replaced_rows_are_not_counted(spark, warehouse):
    table = store_facts(warehouse, seasons(spark, CAREERS[:6]), PLAYER_SPEC)
    table.upsert(
        seasons(spark, CAREERS[:1]), PLAYER_SPEC.fact_key, seasons(spark, CAREERS[1:2])
    )
    assert count_rows_by(table, "season") == {1996: 2, 1997: 1, 1998: 2}
