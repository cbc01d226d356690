"""Test that ingestion validation accounts for every input row without redundant source scans."""

import pytest

from annals.basketball.model import PLAYER_SPEC
from annals.plans import flows
from annals.plans.erasure import erase_entities
from annals.plans.facts import store_raw_facts
from annals.plans.intake import IngestionReport, validate_facts
from tests.helpers import to_multiset, create_df
from tests.league import season, seasons
from tests.traffic import N_PLAYERS, ROOKIES, traffic

EDGE_CASE_ROWS = [
    *[season("Twin", 1996, 2.0)] * 3,
    *(season("Rival", 1996, pts) for pts in (1.0, 1.0, None)),
    *[season(None, 1996, 1.0)] * 2,
    season("Undated", None, 1.0),
    season("", 1996, None),
    *[season("Twin", 1990, 1.0)] * 2,
    season(None, 2030, 1.0),
]


def test_backfill_scans_source_three_times(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    seasons(spark, ROOKIES + EDGE_CASE_ROWS).coalesce(1).write.parquet(source_path)
    with traffic(spark) as metrics:
        source_df = spark.read.parquet(source_path)
        report = flows.backfill_snapshots(warehouse, source_df, PLAYER_SPEC, 1996, 1996)
    assert report == IngestionReport(
        N_PLAYERS + 2, quarantined=4, copies_removed=4, out_of_range=3
    )
    key_check_rows_read = warehouse.snapshots.read().count()
    assert metrics.rows_read - key_check_rows_read < 3.5 * N_PLAYERS


def test_single_period_load_scans_other_periods_once(spark, warehouse):
    facts_df = seasons(spark, [*ROOKIES, season("Ana", 1997, 1.0)])
    source_df = store_raw_facts(warehouse, facts_df, PLAYER_SPEC).read()
    with traffic(spark) as metrics, validate_facts(
        warehouse, source_df, PLAYER_SPEC, 1997, 1997
    ) as batch:
        assert batch.report == IngestionReport(accepted=1, out_of_range=N_PLAYERS)
    assert metrics.rows_read < 1.5 * N_PLAYERS


@pytest.mark.parametrize("full_load", [False, True])
def test_report_distinguishes_erased_duplicate_and_out_of_range_rows(
    spark, warehouse, full_load
):
    erase_entities(
        warehouse, create_df(spark, [("Twin",)], "player_name string"), PLAYER_SPEC.keys
    )
    with validate_facts(
        warehouse, seasons(spark, EDGE_CASE_ROWS), PLAYER_SPEC, 1996, 1997, full_load
    ) as batch:
        assert to_multiset(batch.rows) == to_multiset([season("", 1996, None)])
    assert batch.report == IngestionReport(
        1, quarantined=4, copies_removed=2, out_of_range=3, erased=3
    )


def test_empty_batch_returns_empty_report(spark, warehouse):
    report = flows.backfill_snapshots(
        warehouse, seasons(spark, []), PLAYER_SPEC, 1996, 1997
    )
    assert report == IngestionReport() and warehouse.snapshots.read().isEmpty()
