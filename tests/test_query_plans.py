"""Tests for shuffle counts, joins and pruning in the operators' physical plans."""

import re

import pytest
from annals.basketball.model import DIMENSION_SPEC, PLAYER_SPEC
from annals.cli import discover_queries
from annals.operators import scd2
from annals.operators.cumulative import backfill, cumulate
from annals.plans.intake import validate_facts
from annals.plans.snapshots import rebuild_snapshots
from annals.queries.inputs import read, season_facts
from tests.helpers import get_physical_plan
from tests.league import seasons

QUERIES = discover_queries()

EXPECTED_SHUFFLES = {
    "snapshot_at": 0,
    "flatten_history": 0,
    "first_vs_latest": 0,
    "career_totals": 0,
    "history_trend": 0,
    "activity_bitmask": 0,
    "snapshot_row_audit": 0,
    "scd_streaks": 1,
    "scd2_attributes": 1,
    "scd2_bridge_gaps": 1,
    "scd2_expand": 1,
    "scd2_interval_audit": 1,
    "snapshot_continuity_audit": 1,
    "most_improved": 1,
    "longest_star_runs": 1,
    "comebacks": 2,
    "user_day_snapshots": 2,
    "daily_running_totals": 3,
}


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_runs_in_jvm_with_expected_shuffle_count(spark, small_tables, name):
    result = QUERIES[name](spark, small_tables)
    assert count_shuffles(result) == EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_backfill_and_scd2_build_share_one_shuffle(spark, small_tables):
    facts = read(spark, small_tables, "player_seasons")
    assert (
        count_shuffles(
            scd2.build_scd2(
                backfill(facts, PLAYER_SPEC, 1996, 2022), DIMENSION_SPEC, 2022
            )
        )
        == 1
    )
    assert (
        count_shuffles(
            scd2.scd2_from_facts(facts, PLAYER_SPEC, DIMENSION_SPEC, 1996, 2022)
        )
        == 1
    )


def test_incremental_steps_use_one_join(spark, small_tables):
    players, new_seasons, dimension = (
        read(spark, small_tables, name)
        for name in ("players", "new_seasons", "players_scd")
    )
    steps = [
        cumulate(players, new_seasons, PLAYER_SPEC, 2023),
        scd2.advance_scd2(dimension, players, DIMENSION_SPEC, 2022),
    ]
    assert [
        (get_physical_plan(step).count("Join"), count_shuffles(step)) for step in steps
    ] == [(1, 2)] * 2
    assert "season_stats" not in get_physical_plan(steps[1])


def test_cleaning_partially_aggregates_before_its_only_shuffle(spark, small_tables):
    _, pre_shuffle_plan = get_physical_plan(season_facts(spark, small_tables)).split(
        "Exchange "
    )
    assert "partial_min" in pre_shuffle_plan


def test_rank_limit_is_applied_before_shuffle(spark, small_tables):
    _, pre_shuffle_plan = get_physical_plan(
        QUERIES["most_improved"](spark, small_tables)
    ).split("Exchange ")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_scan_prunes_nested_fields_and_pushes_down_season_filter(
    spark, small_tables, capsys
):
    QUERIES["first_vs_latest"](spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "season_stats:array<struct<pts:float>>" in plan
    assert "EqualTo(current_season,1998)" in plan


def test_period_filter_prunes_stored_partitions(spark, warehouse):
    stored_df = rebuild_snapshots(
        warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000
    ).read()
    plan = get_physical_plan(stored_df.where("current_season = 1998"))
    assert re.search(r"PartitionFilters: \[[^\]]*= 1998", plan)


def test_backfill_of_validated_facts_uses_one_shuffle(spark, small_tables, warehouse):
    raw_df = read(spark, small_tables, "player_seasons")
    with validate_facts(warehouse, raw_df, PLAYER_SPEC, 1996, 2022) as validated:
        snapshots = backfill(validated.rows, PLAYER_SPEC, 1996, 2022)
        assert count_shuffles(snapshots) == 1
        assert set(raw_df.inputFiles()) < set(snapshots.inputFiles())
