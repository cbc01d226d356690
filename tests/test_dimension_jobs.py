"""Test the output, failure recovery and idempotency of the dimension table jobs."""

import pyarrow.parquet as pq
import pytest

from annals.basketball.model import (
    DIMENSION_SPEC,
    DIMENSION_SCHEMA,
    PLAYER_SPEC,
    STATE_SCHEMA,
)
from annals.operators.cumulative import backfill
from annals.operators.scd2 import build_scd2
from annals.plans import dimension, flows
from annals.plans.snapshots import rebuild_snapshots
from tests.helpers import to_multiset, list_files, create_df, stopping_at
from tests.league import VERSION_1999, VERSION_2000, seasons

INVALID_ROWS = [
    ("Zed", "bad", True, 1996, 9999, 1999),
    ("Zed", "bad", True, 1997, 1997, None),
]


@pytest.fixture
def states(spark):
    return backfill(seasons(spark), PLAYER_SPEC, 1996, 2002).select(*STATE_SCHEMA.names)


@pytest.fixture
def foreign(spark):
    return create_df(spark, VERSION_1999 + INVALID_ROWS, DIMENSION_SCHEMA)


def test_full_pipeline_writes_both_versions_and_sorted_current_state(
    spark, warehouse, as_on_a_cluster
):
    for _ in range(2):
        flows.facts_to_dimension(
            warehouse, seasons(spark), PLAYER_SPEC, DIMENSION_SPEC, 1996, 2000
        )
        assert to_multiset(warehouse.dimension.read()) == to_multiset(
            VERSION_1999 + VERSION_2000
        )
    files = sorted(warehouse.table(flows.CURRENT_STATE).read().inputFiles())
    names = [
        name
        for file in files
        for name in pq.read_table(file)["player_name"].to_pylist()
    ]
    assert names == ["Ana", "Bo", "Cy", "Di", "Ed", "Flo"]


def test_close_period_recovers_from_failure_between_writes(spark, warehouse):
    def run_close_period():
        flows.close_period(warehouse, seasons(spark), PLAYER_SPEC, DIMENSION_SPEC, 2000)

    snapshot_table = rebuild_snapshots(
        warehouse, seasons(spark), PLAYER_SPEC, 1996, 1999
    )
    dimension.build_version(warehouse, snapshot_table.read(), DIMENSION_SPEC, 1999)
    with stopping_at("snapshots", after=True):
        run_close_period()
    assert (snapshot_table.partitions()[-1], warehouse.dimension.partitions()) == (
        2000,
        [1999],
    )
    run_close_period()
    assert to_multiset(warehouse.dimension.read()) == to_multiset(
        VERSION_1999 + VERSION_2000
    )
    files_before = list_files(warehouse.folder)
    run_close_period()
    assert list_files(warehouse.folder) == files_before


def test_catch_up_resumes_without_rewriting_and_quarantines_invalid_rows(
    spark, warehouse, foreign, states
):
    source_df = states.union(
        create_df(spark, [("Zed", "elite", True, 2002)], STATE_SCHEMA)
    )
    table = dimension.import_valid_version(warehouse, foreign, DIMENSION_SPEC, 1999)
    with stopping_at("dimension", write=2):
        flows.catch_up_dimension(warehouse, source_df, DIMENSION_SPEC, 2000, 2002)
    assert table.partitions() == [1999, 2000]
    committed_files = table.read([2000]).inputFiles()
    flows.catch_up_dimension(warehouse, source_df, DIMENSION_SPEC, 2000, 2002)
    assert table.read([2000]).inputFiles() == committed_files
    for version in range(1999, 2003):
        assert to_multiset(table.read([version])) == to_multiset(
            build_scd2(states, DIMENSION_SPEC, version)
        )
    sources = ("dimension", "states")
    reason_dfs = [
        warehouse.quarantined(name).read().select("reason") for name in sources
    ]
    assert to_multiset(reason_dfs[0]) == to_multiset(
        [("bad_range",), ("stale_version",)]
    )
    assert to_multiset(reason_dfs[1]) == to_multiset([("unknown_label",)])


def test_advance_version_requires_previous_version(warehouse, foreign, states):
    dimension.import_dimension(warehouse, foreign, DIMENSION_SPEC, 1999)
    with pytest.raises(ValueError, match="version 2000 is not stored"):
        dimension.advance_version(warehouse, states, DIMENSION_SPEC, 2001)


def test_upsert_is_idempotent_and_recovers_from_failure(warehouse, foreign, states):
    table = dimension.import_dimension(warehouse, foreign, DIMENSION_SPEC, 1999)
    with stopping_at("dimension"):
        dimension.upsert_version(warehouse, states, DIMENSION_SPEC, 2000)
    changes = [
        to_multiset(dimension.upsert_version(warehouse, states, DIMENSION_SPEC, 2000))
        for _ in range(2)
    ]
    assert changes[0] == changes[1] and changes[0].total() == 9
    assert to_multiset(table.read()) == to_multiset(VERSION_2000 + INVALID_ROWS)


def test_late_arriving_states_update_only_affected_players(spark, warehouse, foreign):
    table = dimension.import_dimension(warehouse, foreign, DIMENSION_SPEC, 1999)
    late_states_df = create_df(spark, [("Di", "average", True, 1998)], STATE_SCHEMA)
    merged_interval = ("Di", "average", True, 1997, 1999, 1999)
    unaffected_rows = [row for row in VERSION_1999 + INVALID_ROWS if row[0] != "Di"]
    for _ in range(2):
        repaired_df = dimension.apply_late_states(
            warehouse, late_states_df, DIMENSION_SPEC, 1996, 1999
        )
        assert to_multiset(repaired_df) == to_multiset([merged_interval])
        assert to_multiset(table.read()) == to_multiset(
            [merged_interval, *unaffected_rows]
        )


def test_repairs_quarantine_dropped_rows_and_preserve_version_on_failure(
    spark, warehouse
):
    null_end_rows = [(name, "bad", True, 1996, None, 1999) for name in ("Yan", "Zed")]
    dimension_df = create_df(spark, VERSION_1999 + null_end_rows, DIMENSION_SCHEMA)
    table = dimension.import_dimension(warehouse, dimension_df, DIMENSION_SPEC, 1999)
    late_states_df = create_df(spark, [("Yan", "bad", True, 1999)], STATE_SCHEMA)
    added_rows = to_multiset(
        dimension.apply_late_states(
            warehouse, late_states_df, DIMENSION_SPEC, 1996, 1999
        )
    )
    with stopping_at("dimension"):
        dimension.compact_version(warehouse, DIMENSION_SPEC, 1996, 1999)
    assert (
        to_multiset(table.read())
        == to_multiset(VERSION_1999 + null_end_rows[1:]) + added_rows
    )
    dimension.compact_version(warehouse, DIMENSION_SPEC, 1996, 1999)
    assert to_multiset(table.read()) == to_multiset(VERSION_1999) + added_rows
    assert to_multiset(
        warehouse.quarantined("dimension").read().drop("reason", "load")
    ) == to_multiset(null_end_rows)


def test_rollback_preserves_later_version(spark, warehouse):
    latest_df = create_df(spark, VERSION_2000, DIMENSION_SCHEMA)
    dimension.store_version(warehouse, latest_df, DIMENSION_SPEC, 2000)
    table = dimension.roll_back(warehouse, DIMENSION_SPEC, 2000, 1999)
    assert to_multiset(table.read()) == to_multiset(VERSION_1999 + VERSION_2000)


def test_republishing_preserves_surrogate_keys(spark, warehouse):
    def publish(rows, version):
        dimension_df = create_df(spark, rows, DIMENSION_SCHEMA)
        table = dimension.publish_version(
            warehouse, dimension_df, DIMENSION_SPEC, version
        )
        return set(
            to_multiset(
                table.read().select("interval_id", *DIMENSION_SPEC.interval_key)
            )
        )

    assert publish(VERSION_1999, 1999) < publish(VERSION_2000, 2000)
