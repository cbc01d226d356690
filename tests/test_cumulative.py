from collections import Counter

import pytest
from hypothesis import given
from pyspark.sql import functions as F

from annals import CumulativeSpec
from annals.basketball.model import (
    HISTORY_ONLY_SPEC,
    PLAYER_SPEC,
    SNAPSHOT_SCHEMA,
    TIERED_SPEC,
)
from annals.operators import histories
from annals.operators.corrections import repair_snapshots
from annals.operators.cumulative import (
    align_raw_facts,
    align_periods,
    backfill,
    cumulate,
    derive_state,
    period_range,
    snapshot_as_of,
)
from tests.helpers import to_multiset, create_df
from tests.league import random_seasons, season, seasons


@pytest.fixture
def snapshots(spark):
    return backfill(seasons(spark), PLAYER_SPEC, 1996, 2000)


def make_snapshot_row(name, history, idle=0):
    return (name, "6-0", None, None, None, None, history, "good", idle, 1999, True)


def test_period_range(spark):
    assert to_multiset(period_range(seasons(spark), PLAYER_SPEC)) == to_multiset(
        [(1996, 2000)]
    )
    assert to_multiset(period_range(seasons(spark, []), PLAYER_SPEC)) == to_multiset(
        [(None, None)]
    )


def test_backfill_computes_expected_class_inactive_years_and_history(snapshots):
    states_by_player = {}
    for row in snapshots.orderBy("current_season").collect():
        assert row.isactive == (row.years_since_last_played == 0)
        state = (
            f"{row.scoring_class} {row.years_since_last_played} {len(row.season_stats)}"
        )
        states_by_player.setdefault(row.player_name, []).append(state)
    assert states_by_player == {
        "Ana": ["star 0 1", "star 0 2", "star 1 2", "star 2 2", "star 0 3"],
        "Bo": ["bad 0 1", "average 0 2", "good 0 3", "star 0 4", "star 0 5"],
        "Cy": ["bad 0 1", "bad 0 2", "bad 1 2", "bad 2 2"],
        "Di": ["average 0 1", "good 0 2", "average 0 3", "average 1 3"],
        "Ed": ["bad 0 1"],
        "Flo": ["bad 0 1", "average 0 2"],
    }


def test_attributes_keep_latest_non_null_value(snapshots):
    result_df = snapshots.filter(
        "player_name IN ('Ana', 'Flo') AND current_season >= 1999"
    )
    assert to_multiset(
        result_df.select("player_name", "current_season", "height", "college")
    ) == to_multiset(
        [
            ("Ana", 1999, "6-6", "North"),
            ("Ana", 2000, "6-7", "North"),
            ("Flo", 1999, "6-6", None),
            ("Flo", 2000, "6-6", "Lake"),
        ]
    )


@pytest.mark.parametrize("spec", [HISTORY_ONLY_SPEC, PLAYER_SPEC])
@given(rows=random_seasons)
def test_backfill_matches_incremental_load(spark, spec, rows):
    facts_df = seasons(spark, rows)
    backfill_df = backfill(facts_df, spec, 1996, 2000)
    latest_rows, incremental_rows = [], Counter()
    for year in range(1996, 2001):
        latest_rows = cumulate(
            create_df(spark, latest_rows, backfill_df.schema), facts_df, spec, year
        ).collect()
        incremental_rows += to_multiset(latest_rows)
    assert to_multiset(backfill_df) == incremental_rows
    assert to_multiset(snapshot_as_of(facts_df, spec, 1996, 2000)) == to_multiset(
        latest_rows
    )


@given(rows=random_seasons)
def test_backfill_resumes_from_existing_snapshot(spark, rows):
    facts_df = seasons(spark, rows)
    initial_df = backfill(facts_df, TIERED_SPEC, 1996, 1997)
    resumed_df = backfill(facts_df, TIERED_SPEC, 1998, 2003, initial_df)
    assert to_multiset(initial_df) + to_multiset(resumed_df) == to_multiset(
        backfill(facts_df, TIERED_SPEC, 1996, 2003)
    )


def test_reversed_range_returns_no_snapshots(spark):
    assert backfill(seasons(spark), PLAYER_SPEC, 2000, 1996).isEmpty()


def test_corrupt_snapshot_rows_are_carried_forward_or_extended(spark):
    rows = [
        make_snapshot_row("absent", None, idle=None),
        make_snapshot_row("present", None),
    ]
    previous_df = create_df(spark, rows, SNAPSHOT_SCHEMA)
    facts_df = seasons(spark, [season("present", 2000, None)])
    expected = [
        ("absent", None, "good", None, False),
        ("present", [(2000, 70, None, 5.0, 2.5)], "bad", 0, True),
    ]
    incremental_df = cumulate(previous_df, facts_df, PLAYER_SPEC, 2000)
    for result_df in (
        incremental_df,
        backfill(facts_df, PLAYER_SPEC, 2000, 2000, previous_df),
    ):
        assert to_multiset(
            result_df.drop(*PLAYER_SPEC.attributes, "current_season")
        ) == to_multiset(expected)


def test_backfill_supports_custom_column_spec(spark):
    spec = CumulativeSpec(("shop", "item"), "week", ("sold",), idle_col="idle")
    sales = [(1, "x", 7, 2.0), (2, "x", 8, 3.0)]
    facts_df = create_df(spark, sales, "shop long, item string, week long, sold double")
    assert to_multiset(backfill(facts_df, spec, 7, 8)) == to_multiset(
        [
            (1, "x", [(7, 2.0)], 0, 7),
            (1, "x", [(7, 2.0)], 1, 8),
            (2, "x", [(8, 3.0)], 0, 8),
        ]
    )


def test_derives_state_from_history_only(spark, snapshots):
    history_only_df = backfill(seasons(spark), HISTORY_ONLY_SPEC, 1996, 2000)
    assert to_multiset(derive_state(history_only_df, PLAYER_SPEC)) == to_multiset(
        snapshots
    )


def test_repair_restores_missing_and_corrupt_rows(snapshots):
    def matches_key(name, year):
        return (F.col("player_name") == name) & (F.col("current_season") == year)

    history = F.col("season_stats")
    null_pts_history = F.transform(
        history, lambda item: item.withField("pts", F.lit(None).cast("float"))
    )
    corrupt_df = snapshots.filter(~matches_key("Cy", 1999)).withColumns(
        {
            "season_stats": F.when(matches_key("Bo", 1997), null_pts_history).when(
                ~matches_key("Di", 2000), history
            ),
            "scoring_class": F.when(~matches_key("Ana", 1998), F.col("scoring_class")),
            "height": F.when(~matches_key("Ana", 1999), F.col("height")),
        }
    )
    assert (to_multiset(snapshots) - to_multiset(corrupt_df)).total() == 5
    assert to_multiset(
        repair_snapshots(corrupt_df, PLAYER_SPEC, 1996, 2000)
    ) == to_multiset(snapshots)


def test_skewed_batch_alignment_matches_full_outer_join(
    spark, snapshots, as_on_a_cluster
):
    hot_key_rows = [
        season(name, 2000, float(i % 9)) for i in range(40) for name in ("Bo", None)
    ]
    batch_df = seasons(spark, [*hot_key_rows, season("New", 2000, 1.0)])
    aligned = to_multiset(align_raw_facts(snapshots, batch_df, PLAYER_SPEC, 2000))
    assert aligned == to_multiset(align_periods(snapshots, batch_df, PLAYER_SPEC, 2000))
    assert aligned.total() == 85


def test_flatten_history_returns_original_facts(spark, snapshots):
    facts_df = seasons(spark).drop(*PLAYER_SPEC.attributes)
    assert to_multiset(
        histories.flatten_history(snapshots, PLAYER_SPEC, 2000)
    ) == to_multiset(facts_df)
    is_ana = F.col("player_name") == "Ana"
    filtered_df = histories.flatten_history(snapshots, PLAYER_SPEC, 2000, where=is_ana)
    assert to_multiset(filtered_df) == to_multiset(facts_df.filter(is_ana))


@pytest.mark.parametrize(
    ("single_precision", "inexact"), [(False, 11 / 3 * 100), (True, 366.66667461395264)]
)
def test_first_vs_latest(snapshots, single_precision, inexact):
    report_df = histories.first_vs_latest(
        snapshots, PLAYER_SPEC, 2000, "pts", single_precision
    )
    ratios = dict(report_df.select("player_name", "performance").collect())
    assert ratios == {
        "Ana": 75,
        "Bo": 250,
        "Cy": 400,
        "Di": 100,
        "Ed": None,
        "Flo": inexact,
    }


def test_activity_bitmask_rejects_too_many_periods(snapshots):
    with pytest.raises(ValueError, match="63 periods"):
        histories.build_activity_bitmask(snapshots, PLAYER_SPEC, 1900, 2000, recent=5)
