from dataclasses import replace

import pytest
from hypothesis import given
from pyspark.sql import functions as F

from annals.basketball.model import (
    DIMENSION_SPEC,
    DIMENSION_SCHEMA,
    PLAYER_SPEC,
    STATE_SCHEMA,
)
from annals.operators import audits, intervals, scd2
from annals.operators.cumulative import backfill
from tests import league
from tests.helpers import to_multiset, create_df
from tests.league import random_seasons, random_states, seasons


@pytest.fixture
def snapshots(spark):
    return backfill(seasons(spark), PLAYER_SPEC, 1996, 2000)


@pytest.fixture
def version_1999(spark):
    return create_df(spark, league.VERSION_1999, DIMENSION_SCHEMA)


def create_states_df(spark, class_by_period: dict):
    return create_df(
        spark,
        [("a", label, True, period) for period, label in class_by_period.items()],
        STATE_SCHEMA,
    )


def spans(dimension):
    sorted_rows = dimension.orderBy("start_season").collect()
    return [
        (row.scoring_class, row.start_season, row.end_season) for row in sorted_rows
    ]


def test_full_build(snapshots):
    assert to_multiset(scd2.build_scd2(snapshots, DIMENSION_SPEC, 1999)) == to_multiset(
        league.VERSION_1999
    )
    assert to_multiset(scd2.build_scd2(snapshots, DIMENSION_SPEC, 2000)) == to_multiset(
        league.VERSION_2000
    )


def test_open_and_closed_records(version_1999):
    open_df = scd2.open_records(version_1999, DIMENSION_SPEC, 1999).drop(
        "current_season"
    )
    closed_df = scd2.closed_records(version_1999, DIMENSION_SPEC, 1999).drop(
        "current_season"
    )
    assert (to_multiset(open_df), to_multiset(closed_df)) == (
        to_multiset(league.OPEN_IN_1999),
        to_multiset(league.CLOSED_IN_1999),
    )


def test_incremental_update_handles_unchanged_changed_and_new_records(
    version_1999, snapshots
):
    updated_df = scd2.advance_scd2(version_1999, snapshots, DIMENSION_SPEC, 2000)
    assert to_multiset(updated_df) == to_multiset(league.VERSION_2000)
    changes = scd2.label_changes(version_1999, snapshots, DIMENSION_SPEC, 2000)
    assert to_multiset(scd2.extend_unchanged(changes)) == to_multiset(
        league.EXTENDED_IN_2000
    )
    assert to_multiset(scd2.split_changed(changes)) == to_multiset(
        league.CHANGED_IN_2000
    )
    assert to_multiset(scd2.open_new(changes)) == to_multiset(league.NEW_IN_2000)


def test_change_flags_and_streak_ids_start_at_zero(spark):
    states = scd2.with_previous_state(
        create_states_df(spark, dict(enumerate("AAABBC"))), DIMENSION_SPEC
    )
    streaks = scd2.number_streaks(
        scd2.flag_changes(states, DIMENSION_SPEC), DIMENSION_SPEC
    )
    sorted_rows = streaks.orderBy("current_season").collect()
    assert [row.change_indicator for row in sorted_rows] == [0, 0, 0, 1, 0, 1]
    assert [row.streak_identifier for row in sorted_rows] == [0, 0, 0, 1, 1, 2]


def test_null_is_treated_as_a_distinct_state(spark):
    dimension = scd2.build_scd2(
        create_states_df(spark, {1: "A", 2: None, 3: None, 4: "A"}), DIMENSION_SPEC, 4
    )
    assert spans(dimension) == [("A", 1, 1), (None, 2, 3), ("A", 4, 4)]


def test_missing_period_closes_interval_unless_gaps_are_bridged(spark):
    states = create_states_df(spark, {1: "A", 2: "A", 4: "A", 6: "B"})
    assert spans(scd2.build_scd2(states, DIMENSION_SPEC, 6)) == [
        ("A", 1, 2),
        ("A", 4, 4),
        ("B", 6, 6),
    ]
    bridged_df = scd2.build_scd2(states, DIMENSION_SPEC, 6, bridge_gaps=True)
    assert spans(bridged_df) == [("A", 1, 4), ("B", 6, 6)]


@given(rows=random_states)
def test_incremental_update_and_rollback_match_full_builds(spark, rows):
    states = create_df(spark, rows, STATE_SCHEMA)
    previous_df, current_df = (
        scd2.build_scd2(states, DIMENSION_SPEC, year) for year in (1999, 2000)
    )
    assert to_multiset(
        scd2.advance_scd2(previous_df, states, DIMENSION_SPEC, 2000)
    ) == to_multiset(current_df)
    assert to_multiset(
        intervals.rollback(current_df, DIMENSION_SPEC, 2000, 1999)
    ) == to_multiset(previous_df)


@given(rows=random_states)
def test_expanding_intervals_returns_each_input_state_once(spark, rows):
    dimension = scd2.build_scd2(
        create_df(spark, rows, STATE_SCHEMA), DIMENSION_SPEC, 2001
    )
    expanded_df = intervals.expand_intervals(dimension, DIMENSION_SPEC, 1995, 2001)
    assert to_multiset(
        expanded_df.select(*STATE_SCHEMA.names, "n_covering")
    ) == to_multiset((*row, 1) for row in rows)


@given(rows=random_states, late=random_states)
def test_overlaying_late_arriving_states_matches_full_rebuild(spark, rows, late):
    dimension = scd2.build_scd2(
        create_df(spark, rows, STATE_SCHEMA), DIMENSION_SPEC, 2001
    )
    repaired_df = intervals.overlay_states(
        dimension, create_df(spark, late, STATE_SCHEMA), DIMENSION_SPEC, 1995, 2001
    )
    merged_rows = {(row[0], row[-1]): row for row in rows + late}.values()
    rebuilt_df = scd2.build_scd2(
        create_df(spark, merged_rows, STATE_SCHEMA), DIMENSION_SPEC, 2001
    )
    assert to_multiset(repaired_df) == to_multiset(rebuilt_df)


@pytest.mark.parametrize("tracked", [DIMENSION_SPEC.tracked, ("height",)])
@given(rows=random_seasons)
def test_build_from_facts_matches_build_from_snapshots(spark, tracked, rows):
    facts = seasons(spark, rows)
    scd_spec = replace(DIMENSION_SPEC, tracked=tracked)
    expected_df = scd2.build_scd2(
        backfill(facts, PLAYER_SPEC, 1996, 2003), scd_spec, 2003
    )
    assert to_multiset(
        scd2.scd2_from_facts(facts, PLAYER_SPEC, scd_spec, 1996, 2003)
    ) == to_multiset(expected_df)


def test_compact_splits_outer_interval_around_nested_interval(spark):
    rows = [
        ("a", "A", True, 1, 6, 9),
        ("a", "B", True, 3, 4, 9),
        ("a", "A", True, 7, 7, 9),
    ]
    compacted_df = intervals.compact(
        create_df(spark, rows, DIMENSION_SCHEMA), DIMENSION_SPEC, 1, 9
    )
    assert spans(compacted_df) == [("A", 1, 2), ("B", 3, 4), ("A", 5, 7)]
    assert to_multiset(
        intervals.compact(compacted_df, DIMENSION_SPEC, 1, 9)
    ) == to_multiset(compacted_df)


def test_rollback_rejects_later_target_version(version_1999):
    with pytest.raises(ValueError, match="later version"):
        intervals.rollback(version_1999, DIMENSION_SPEC, 1999, 2000)


def test_new_interval_ids_do_not_collide_with_existing_ids(version_1999):
    def collect_ids(df):
        return {
            (row.player_name, row.start_season): row.interval_id for row in df.collect()
        }

    existing_id = collect_ids(
        intervals.with_interval_ids(version_1999, DIMENSION_SPEC, None)
    )["Ana", 1996]
    existing_df = version_1999.filter("player_name = 'Flo'").withColumn(
        "interval_id", F.lit(existing_id)
    )
    assigned_ids = collect_ids(
        intervals.with_interval_ids(version_1999, DIMENSION_SPEC, existing_df)
    )
    assert assigned_ids["Flo", 1999] == existing_id
    assert len(set(assigned_ids.values())) == len(league.VERSION_1999)


def test_valid_tables_pass_audits(snapshots, version_1999):
    assert audits.audit_rows(snapshots, PLAYER_SPEC).isEmpty()
    assert audits.audit_continuity(snapshots, PLAYER_SPEC, 2000).isEmpty()
    assert audits.audit_intervals(version_1999, DIMENSION_SPEC, 1999).isEmpty()
