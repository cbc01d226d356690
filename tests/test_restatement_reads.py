"""Tests that restatement scans snapshots once and reports the same diff for any storage layout."""

import pytest

from annals.basketball.model import PLAYER_SPEC, UPDATE_SCHEMA, UPDATE_FEED_SPEC
from annals.operators.corrections import diff_histories
from annals.operators.cumulative import backfill
from annals.plans.snapshots import rebuild_snapshots, restate_snapshots
from tests.helpers import to_multiset, create_df
from tests.league import SEASONS, season, seasons
from tests.traffic import N_PLAYERS, ROOKIES, traffic


def create_change_feed(spark, *changes):
    rows = [
        (update_id, None, operation, *row)
        for update_id, (operation, row) in enumerate(changes)
    ]
    return create_df(spark, rows, UPDATE_SCHEMA)


def test_restatement_diff_scans_latest_snapshot_once(spark, warehouse, as_on_a_cluster):
    facts = seasons(spark, ROOKIES)
    updates = create_change_feed(spark, ("upsert", season("P0", 1996, 9.0)))
    rebuild_snapshots(warehouse, facts, PLAYER_SPEC, 1996, 1997)
    changes = restate_snapshots(
        warehouse, facts, updates, PLAYER_SPEC, UPDATE_FEED_SPEC
    )
    with traffic(spark) as metrics:
        actual = to_multiset(changes.select(*PLAYER_SPEC.snapshot_key, "change_type"))
    assert actual == to_multiset([("P0", 1996, "changed"), ("P0", 1997, "changed")])
    assert metrics.rows_read < 1.5 * N_PLAYERS and metrics.shuffled_rows < N_PLAYERS / 4


@pytest.mark.parametrize("bystanders", [[], ROOKIES], ids=["compacted", "merged"])
def test_restatement_diff_is_exact_for_edge_case_and_empty_feeds(
    spark, warehouse, monkeypatch, bystanders
):
    def restate_and_check_diff(rows, updates):
        before = table.read()
        changes = restate_snapshots(
            warehouse, seasons(spark, rows), updates, PLAYER_SPEC, UPDATE_FEED_SPEC
        )
        assert to_multiset(changes) == to_multiset(
            diff_histories(before, table.read(), PLAYER_SPEC, 2000)
        )

    monkeypatch.setattr("annals.sources.tables.UPSERTS_PER_COMPACTION", 3)
    base_rows = SEASONS + bystanders
    first_insert = season("Gus", 1999, 1.0)
    second_insert = season("", 1998, None)
    table = rebuild_snapshots(
        warehouse, seasons(spark, base_rows), PLAYER_SPEC, 1996, 2000
    )
    restate_and_check_diff(base_rows, create_change_feed(spark))
    restate_and_check_diff(
        base_rows, create_change_feed(spark, ("upsert", first_insert))
    )
    deleted_keys = [("Ana", 1996), ("Ed", 2000), ("Nobody", 1997)]
    ignored_rows = [
        season(None, 1997, 1.0),
        season("Bo", None, 1.0),
        season("Bo", 1990, 1.0),
    ]
    deletions = [("delete", season(*key, None)) for key in deleted_keys]
    edge_case_feed = create_change_feed(
        spark,
        *deletions,
        *(("upsert", row) for row in [second_insert, *ignored_rows]),
        (None, first_insert)
    )
    restate_and_check_diff(
        [*base_rows, first_insert, season("Ed", 1990, 1.0)],
        edge_case_feed.union(edge_case_feed),
    )
    corrected_rows = [
        row
        for row in [*base_rows, first_insert, second_insert]
        if (row[0], row[6]) not in deleted_keys
    ]
    assert to_multiset(table.read()) == to_multiset(
        backfill(seasons(spark, corrected_rows), PLAYER_SPEC, 1996, 2000)
    )
