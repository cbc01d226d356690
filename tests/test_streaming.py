"""Streaming jobs produce the same tables as a single batch run, even after a mid-batch failure."""

import re
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from annals.basketball.model import (
    DIMENSION_SPEC,
    DIMENSION_SCHEMA,
    GAME_LINE_SCHEMA,
    PLAYER_SPEC,
    SEASON_SCHEMA,
    STATE_SCHEMA,
    UPDATE_SCHEMA,
    UPDATE_FEED_SPEC,
)
from annals.operators.cumulative import snapshot_as_of
from annals.sources.deliveries import read_file_stream, replay, replay_files
from annals.sources.scratch import shared_root
from annals.streaming import events, upkeep
from annals.streaming.runner import StreamOptions, start_stream
from tests.helpers import (
    create_arrow_table,
    to_multiset,
    list_files,
    create_df,
    rows_written,
    stopping_at,
)
from tests.league import SEASONS, season, seasons

GAME_START_TIME = datetime(2020, 11, 2, 19)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes an input file and returns a stream of one file per batch."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def add_file(rows, schema):
        pq.write_table(
            create_arrow_table(rows, schema), input_dir / f"{next(file_ids)}.parquet"
        )
        return read_file_stream(spark, str(input_dir), schema, files_per_batch=1)

    return add_file


def line(line_id, offset_days, pts=10):
    return (
        line_id,
        1,
        "Ana",
        "Otters",
        2020,
        GAME_START_TIME + timedelta(days=offset_days),
        pts,
        None,
        1,
    )


@pytest.mark.parametrize("table", ["live_snapshot", "verdicts/facts"])
def test_late_conflict_retracts_season(spark, warehouse, deliver, table):
    def run(stream):
        upkeep.maintain_snapshot(
            warehouse, stream, PLAYER_SPEC, 1996, 2000
        ).awaitTermination()
        return to_multiset(warehouse.table(upkeep.LIVE_SNAPSHOT).read())

    def build_batch_snapshot(rows):
        return to_multiset(
            snapshot_as_of(seasons(spark, rows), PLAYER_SPEC, 1996, 2000)
        )

    assert run(deliver(SEASONS, SEASON_SCHEMA)) == build_batch_snapshot(SEASONS)
    conflicts = [season("Ana", 2000, 1.0), season("Ed", 2000, 1.0)]
    stream = deliver([*conflicts, SEASONS[0]], SEASON_SCHEMA)
    with stopping_at(table, after=True):
        run(stream)
    retracted = [row for row in SEASONS if row[0] in ("Ana", "Ed") and row[6] == 2000]
    assert run(stream) == build_batch_snapshot(
        [row for row in SEASONS if row not in retracted]
    )
    quarantined_df = warehouse.quarantined("facts").read().drop("load")
    assert to_multiset(quarantined_df) == to_multiset(
        (*row, "conflict", 1) for row in conflicts + retracted
    )


def test_retracting_state_restores_stored_interval(spark, warehouse, deliver):
    intervals = [("a", "bad", True, 1, 3, 3), ("b", "bad", True, 1, 1, 3)]
    stored_df = create_df(spark, intervals, DIMENSION_SCHEMA)

    def run(states):
        stream = deliver(states, STATE_SCHEMA)
        upkeep.maintain_dimension(
            warehouse, stored_df, stream, DIMENSION_SPEC, 1, 4
        ).awaitTermination()
        live_df = warehouse.table(upkeep.LIVE_DIMENSION).read()
        return to_multiset(live_df.drop("isactive", "current_season"))

    unchanged_interval = ("b", "bad", 1, 1)
    split_intervals = [
        ("a", "bad", 1, 1),
        ("a", "star", 2, 2),
        ("a", "bad", 3, 4),
        unchanged_interval,
    ]
    assert run([("a", "star", True, 2), ("a", "bad", True, 4)]) == to_multiset(
        split_intervals
    )
    assert run([("a", "elite", True, 2)]) == to_multiset(
        [("a", "bad", 1, 4), unchanged_interval]
    )


def test_stale_upsert_does_not_restore_deleted_key(warehouse, deliver):
    for update_id, operation in [(2, "delete"), (1, "upsert")]:
        stream = deliver([(update_id, None, operation, *SEASONS[0])], UPDATE_SCHEMA)
        upkeep.maintain_facts(
            warehouse, stream, PLAYER_SPEC, UPDATE_FEED_SPEC
        ).awaitTermination()
    stored_df = warehouse.facts.read().select("update_id", "is_deleted", "pts")
    assert to_multiset(stored_df) == to_multiset([(2, True, None)])


@pytest.mark.parametrize("after", [False, True])
def test_batch_is_applied_to_report_exactly_once(warehouse, deliver, after):
    def sum_points_by_team(lines_df):
        return lines_df.groupBy("team").agg(F.sum("pts").alias("pts"))

    def run(stream):
        query = events.maintain_totals(
            warehouse, "report", stream, sum_points_by_team, ["team"]
        )
        query.awaitTermination()

    run(deliver([line(1, 0)], GAME_LINE_SCHEMA))
    stream = deliver([line(2, 0)], GAME_LINE_SCHEMA)
    with stopping_at("report", after=after):
        run(stream)
    run(stream)
    assert to_multiset(warehouse.table("report").read()) == to_multiset(
        [("Otters", 20)]
    )


def test_batch_writes_rows_only_for_affected_players(warehouse, deliver):
    def run(rows):
        stream = deliver(rows, SEASON_SCHEMA)
        upkeep.maintain_snapshot(
            warehouse, stream, PLAYER_SPEC, 1996, 2000
        ).awaitTermination()

    run([season(f"Player {i}", 1996, 1.0) for i in range(500)])
    with rows_written(warehouse.folder) as written:
        run([season(f"Player {i}", 1997, 1.0) for i in range(40)])
    assert {row["player_name"] for row in written} == {f"Player {i}" for i in range(40)}
    # Per player: a snapshot row, a tombstone for the previous one, and two validation results.
    assert len(written) == 4 * 40


def test_multi_file_table_is_streamed_without_copying(spark, warehouse, tmp_path):
    df = spark.range(60, numPartitions=6)
    batch_sizes = []
    df.write.parquet(str(tmp_path / "table"))
    scratch_dir = shared_root(spark).removeprefix("file:")
    files_before = list_files(scratch_dir)
    stream = replay_files(spark, str(tmp_path / "table"), df.schema, batches=3)
    assert list_files(scratch_dir) == files_before

    def record_batch_size(batch_df, _):
        batch_sizes.append(batch_df.count())

    start_stream(
        warehouse, "ids", stream, record_batch_size, StreamOptions()
    ).awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 60


def test_replay_splits_into_batches_and_preserves_session_config(spark, warehouse):
    batch_sizes, original_conf = [], spark.conf.getAll

    def record_batch_size(batch_df, _):
        batch_sizes.append(batch_df.count())

    stream = replay(spark.range(10, numPartitions=1), batches=3)
    start_stream(
        warehouse, "ids", stream, record_batch_size, StreamOptions(partitions=2)
    ).awaitTermination()
    assert sorted(batch_sizes) == [2, 4, 4]
    assert spark.conf.getAll == original_conf
