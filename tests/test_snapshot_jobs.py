"""Tests for the snapshot and fact table jobs: stored output, failure recovery and idempotency."""

from dataclasses import astuple, replace

import pytest

from annals.basketball import jobs
from annals.basketball.model import (
    EXPORT_SCHEMA,
    HISTORY_ONLY_SPEC,
    PLAYER_SPEC,
    SCORING_TIER_SPEC,
    SEASON_SCHEMA,
    SNAPSHOT_SCHEMA,
    UPDATE_SCHEMA,
    UPDATE_FEED_SPEC,
)
from annals.operators.constraints import ConstraintError
from annals.operators.cumulative import backfill
from annals.plans import facts, flows, snapshots
from annals.plans.intake import IngestionReport, read_ingestion_reports
from tests.helpers import to_multiset, list_files, create_df, rows_written, stopping_at
from tests.league import SEASONS, VERSION_2000, season, seasons


def expected(spark, rows=SEASONS, last=2000):
    return backfill(seasons(spark, rows), PLAYER_SPEC, 1996, last)


def create_change_feed(spark, *changes):
    rows = [(update_id, None, operation, *row) for update_id, operation, row in changes]
    return create_df(spark, rows, UPDATE_SCHEMA)


def test_backfill_report_accounts_for_every_input_row(
    spark, warehouse, as_on_a_cluster
):
    conflicting_rows = [season("Twin", 1997, float(points)) for points in range(30)]
    null_key_rows = [season(None, 1997, 1.0), season("Ana", None, 1.0)]
    duplicate_rows = [SEASONS[0]] * 20 + conflicting_rows[:2] + null_key_rows[:1]
    out_of_range_rows = [season("Old", 1990, 1.0)]
    raw_df = seasons(
        spark,
        SEASONS + conflicting_rows + null_key_rows + duplicate_rows + out_of_range_rows,
    )
    for _ in range(2):
        report = flows.backfill_snapshots(warehouse, raw_df, PLAYER_SPEC, 1996, 2000)
        assert report == IngestionReport(
            16, quarantined=32, copies_removed=23, out_of_range=1
        )
        assert sum(astuple(report)) == raw_df.count()
        assert to_multiset(warehouse.snapshots.read()) == to_multiset(expected(spark))
    expected_reports = [
        (run_number, "facts", 1996, 2000, *astuple(report)) for run_number in (1, 2)
    ]
    assert to_multiset(read_ingestion_reports(warehouse)) == to_multiset(
        expected_reports
    )
    assert warehouse.snapshots.read().schema == SNAPSHOT_SCHEMA
    quarantined_df = (
        warehouse.quarantined("facts").read().select(*SEASON_SCHEMA.names, "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(*row, "conflict") for row in conflicting_rows]
        + [(*row, "null_key") for row in null_key_rows]
    )


def test_yearly_load_seeds_appends_and_is_idempotent(spark, warehouse):
    flows.load_period(warehouse, seasons(spark), PLAYER_SPEC, 1996)
    seed_files = warehouse.snapshots.read([1996]).inputFiles()
    for _ in range(2):
        flows.load_period(warehouse, seasons(spark), PLAYER_SPEC, 1997)
    assert to_multiset(warehouse.snapshots.read()) == to_multiset(
        expected(spark, last=1997)
    )
    assert warehouse.snapshots.read([1996]).inputFiles() == seed_files
    with pytest.raises(ValueError, match="needs snapshot 1998"):
        snapshots.add_snapshots(warehouse, seasons(spark), PLAYER_SPEC, 1999, 1999)


def test_failed_backfill_resumes_after_last_complete_snapshot(spark, warehouse):
    def run_backfill():
        raw_df = seasons(spark)
        flows.catch_up_snapshots(
            warehouse, raw_df, PLAYER_SPEC, 1996, 2002, periods_per_write=3
        )

    with stopping_at("snapshots", write=3):
        run_backfill()
    assert warehouse.snapshots.partitions() == [1996, 1997, 1998]
    committed_files = set(warehouse.snapshots.read().inputFiles())
    run_backfill()
    assert to_multiset(warehouse.snapshots.read()) == to_multiset(
        expected(spark, last=2002)
    )
    assert committed_files < set(warehouse.snapshots.read().inputFiles())
    files = list_files(warehouse.folder)
    run_backfill()
    assert list_files(warehouse.folder) == files


def test_restatement_matches_backfill_of_corrected_facts(spark, warehouse):
    updated_row = season("Ana", 1997, 5.0, "7-0", "South")
    inserted_row = season("Gus", 1999, 12.0)
    changes = create_change_feed(
        spark,
        (1, "upsert", updated_row),
        (2, "upsert", inserted_row),
        (3, "delete", season("Ed", 2000, None)),
    )
    unchanged_rows = [
        row for row in SEASONS if (row[0], row[6]) not in {("Ana", 1997), ("Ed", 2000)}
    ]
    table = snapshots.rebuild_snapshots(
        warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000
    )
    unaffected_files = table.read([1996]).inputFiles()
    for n_changed in (7, 0):
        diff_df = snapshots.restate_snapshots(
            warehouse, seasons(spark), changes, PLAYER_SPEC, UPDATE_FEED_SPEC
        )
        assert diff_df.count() == n_changed
        assert to_multiset(table.read()) == to_multiset(
            expected(spark, [*unchanged_rows, updated_row, inserted_row])
        )
    assert table.read([1996]).inputFiles() == unaffected_files


def test_patching_late_rows_matches_backfill_and_is_idempotent(spark, warehouse):
    late_rows = [
        row
        for row in SEASONS
        if row[0] == "Ed" or (row[0] != "Bo" and row[6] in (1997, 2000))
    ]
    on_time_df = seasons(spark, [row for row in SEASONS if row not in late_rows])
    table = snapshots.rebuild_snapshots(warehouse, on_time_df, PLAYER_SPEC, 1996, 2000)
    for _ in range(2):
        snapshots.patch_snapshot(
            warehouse, seasons(spark, late_rows), PLAYER_SPEC, 2000
        )
        assert to_multiset(table.read([2000])) == to_multiset(
            expected(spark).filter("current_season = 2000")
        )


def test_schema_upgrade_is_atomic(spark, warehouse):
    table = snapshots.rebuild_snapshots(
        warehouse, seasons(spark), HISTORY_ONLY_SPEC, 1996, 2000
    )
    before = to_multiset(table.read())
    with stopping_at("snapshots"):
        snapshots.upgrade_snapshots(warehouse, PLAYER_SPEC, SNAPSHOT_SCHEMA)
    assert to_multiset(table.read()) == before
    snapshots.upgrade_snapshots(warehouse, PLAYER_SPEC, SNAPSHOT_SCHEMA)
    assert (table.read().schema, to_multiset(table.read())) == (
        SNAPSHOT_SCHEMA,
        to_multiset(expected(spark)),
    )


def test_reclassification_matches_backfill_with_new_thresholds(spark, warehouse):
    tier = replace(
        SCORING_TIER_SPEC, thresholds=((24, "star"), (16, "good"), (8, "average"))
    )
    snapshots.reclassify_snapshots(warehouse, expected(spark), PLAYER_SPEC, tier)
    rebuilt_df = backfill(seasons(spark), replace(PLAYER_SPEC, tier=tier), 1996, 2000)
    assert to_multiset(warehouse.snapshots.read()) == to_multiset(rebuilt_df)


def test_archiving_does_not_lose_or_duplicate_rows_after_failure(spark, warehouse):
    snapshots_df = expected(spark).filter(
        "player_name != 'Cy' OR current_season = 1997"
    )
    live_table = snapshots.import_snapshots(warehouse, snapshots_df, PLAYER_SPEC)
    with stopping_at("snapshots"):
        snapshots.archive_snapshots(warehouse, PLAYER_SPEC, last=2000, keep=2)
    assert to_multiset(live_table.read()) == to_multiset(snapshots_df)
    for _ in range(2):
        archive_table = snapshots.archive_snapshots(
            warehouse, PLAYER_SPEC, last=2000, keep=2
        )
        assert to_multiset(live_table.read()) == to_multiset(
            snapshots_df.filter("current_season > 1998 OR player_name = 'Cy'")
        )
        assert to_multiset(live_table.read()) + to_multiset(
            archive_table.read()
        ) == to_multiset(snapshots_df)


def test_feed_merge_handles_out_of_order_feeds_and_recovers_from_failure(
    spark, warehouse
):
    base_rows = [
        season("Ana", 1996, 1.0),
        season("Ana", 1997, 2.0),
        season("Bo", 1997, 3.0),
    ]
    newer_feed = create_change_feed(
        spark, (5, "delete", base_rows[1]), (6, "upsert", season("Cy", 1998, None))
    )
    older_feed = create_change_feed(
        spark, (1, "upsert", base_rows[1]), (2, "merge", base_rows[2])
    )
    facts.store_correctable_facts(
        warehouse, seasons(spark, base_rows), newer_feed, PLAYER_SPEC, UPDATE_FEED_SPEC
    )

    def read_live_rows():
        return to_multiset(
            facts.read_live_facts(warehouse, UPDATE_FEED_SPEC).select(
                *SEASON_SCHEMA.names
            )
        )

    with stopping_at("facts"):
        facts.merge_feed(warehouse, newer_feed, PLAYER_SPEC, UPDATE_FEED_SPEC, "newer")
    assert read_live_rows() == to_multiset(base_rows)
    for load_name, changes in [
        ("newer", newer_feed),
        ("older", older_feed),
        ("newer", newer_feed),
    ]:
        facts.merge_feed(warehouse, changes, PLAYER_SPEC, UPDATE_FEED_SPEC, load_name)
        assert read_live_rows() == to_multiset(
            [base_rows[0], base_rows[2], season("Cy", 1998, None)]
        )
    quarantined_df = (
        warehouse.quarantined("changes").read().select("update_id", "reason", "load")
    )
    assert to_multiset(quarantined_df) == to_multiset([(2, "unknown_kind", "older")])


def test_text_files_load_exactly_once_across_failures_and_replays(spark, warehouse):
    def load(lines):
        raw_df = create_df(spark, lines, EXPORT_SCHEMA)
        line_key = ("file_name", "export_line_id")
        return facts.load_lines(
            warehouse, raw_df, line_key, "raw_line", SEASON_SCHEMA, PLAYER_SPEC
        )

    # Synthetic CSV lines; the first is deliberately truncated inside a quoted field.
    first_batch = [
        (1, "a.csv", '"Ana,6-6'),
        (2, "a.csv", "Ana,,,,,,1996,1,2.5,,"),
        (3, "a.csv", ""),
    ]
    second_batch = [
        (1, "b.csv", '"Bo ""B"", Jr.",,,,,,"1997",,,,'),
        (2, "b.csv", ",,,,,,1997,,,,"),
    ]
    with stopping_at(facts.DELIVERED, write=2):
        load(first_batch)
    load(first_batch)
    assert load(first_batch + second_batch).count() == 5
    table = warehouse.table(facts.DELIVERED)
    loaded_df = table.read().select("player_name", "season", "pts")
    assert to_multiset(loaded_df) == to_multiset(
        [("Ana", 1996, 2.5), ('Bo "B", Jr.', 1997, None)]
    )
    assert table.read().schema == SEASON_SCHEMA
    assert table.partitions() == [1996, 1997]
    quarantined_df = warehouse.quarantined("lines").read().drop("load")
    assert to_multiset(quarantined_df) == to_multiset(
        [(*first_batch[0], "malformed"), (*second_batch[1], "no_key")]
    )


def test_null_period_rows_are_quarantined_once_across_load_ranges(spark, warehouse):
    null_period_rows = [season("Ana", None, 1.0), season("Bo", None, 2.0)]
    flows.load_period(
        warehouse, seasons(spark, SEASONS + null_period_rows), PLAYER_SPEC, 1996
    )
    report = flows.load_period(
        warehouse, seasons(spark, SEASONS + null_period_rows[:1]), PLAYER_SPEC, 1997
    )
    assert report.quarantined == 1
    quarantined_df = (
        warehouse.quarantined("facts")
        .read()
        .select(*SEASON_SCHEMA.names, "times_delivered")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (*row, 1) for row in null_period_rows
    )


def test_correction_rewrites_only_affected_player_from_corrected_season_onward(
    spark, warehouse
):
    snapshots.rebuild_snapshots(warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000)
    changes = create_change_feed(spark, (1, "upsert", season("Ana", 1997, 5.0)))
    with rows_written(warehouse.folder) as written:
        snapshots.restate_snapshots(
            warehouse, seasons(spark), changes, PLAYER_SPEC, UPDATE_FEED_SPEC
        )
    assert [row["player_name"] for row in written] == ["Ana"] * 4


def test_repair_is_noop_on_valid_table_with_history_before_first_snapshot(
    spark, warehouse
):
    facts_df = seasons(
        spark, [season("Old", 1994, 9.0), season("Old", 1996, 21.0), *SEASONS]
    )
    valid_df = backfill(facts_df, PLAYER_SPEC, 1994, 2000).filter(
        "current_season >= 1996"
    )
    snapshots.import_snapshots(warehouse, valid_df, PLAYER_SPEC)
    with rows_written(warehouse.folder) as written:
        table = snapshots.repair_stored_snapshots(warehouse, PLAYER_SPEC, 2000)
    assert not written and to_multiset(table.read()) == to_multiset(valid_df)
    history_df = (
        table.read([1996]).filter("player_name = 'Old'").select("season_stats.season")
    )
    assert to_multiset(history_df) == to_multiset([([1994, 1996],)])


def test_repair_preserves_late_patches_and_quarantines_overwritten_rows(
    spark, warehouse
):
    late_rows = [season("Bo", 1996, 24.0), season("Cy", 1996, 7.0)]
    table = snapshots.rebuild_snapshots(
        warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000
    )
    before = to_multiset(
        snapshots.patch_snapshot(
            warehouse, seasons(spark, late_rows), PLAYER_SPEC, 2000
        ).read()
    )
    corrected_rows = [
        row for row in SEASONS if (row[0], row[6]) != ("Bo", 1996)
    ] + late_rows
    columns = [
        "player_name",
        "current_season",
        "season_stats",
        "scoring_class",
        "isactive",
    ]
    for _ in range(2):
        snapshots.repair_stored_snapshots(warehouse, PLAYER_SPEC, 2000)
        assert to_multiset(table.read().select(columns)) == to_multiset(
            expected(spark, corrected_rows).select(columns)
        )
        overwritten_rows = to_multiset(
            warehouse.quarantined("snapshots").read().select(SNAPSHOT_SCHEMA.names)
        )
        assert (
            overwritten_rows == before - to_multiset(table.read())
            and overwritten_rows.total() == 4 + 3
        )


def test_job_results_are_unchanged_after_archiving(spark, warehouse):
    def get_live_table_bytes():
        files = list_files(warehouse.path("snapshots"))
        return sum(file.stat().st_size for file in files if file.suffix == ".parquet")

    snapshots.rebuild_snapshots(warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000)
    full_size = get_live_table_bytes()
    assert (
        jobs.archive(spark, warehouse.folder, last=2000, keep=2).folders_to_delete == []
    )
    assert get_live_table_bytes() < full_size / 2
    snapshots.add_snapshots(warehouse, seasons(spark), PLAYER_SPEC, 1999, 1999)
    assert to_multiset(snapshots.read_snapshots_with_archive(warehouse)) == to_multiset(
        expected(spark)
    )
    jobs.build_dimension(spark, warehouse.folder, 2000)
    assert to_multiset(warehouse.dimension.read()) == to_multiset(VERSION_2000)
    updated_row = season("Ana", 1996, 5.0)
    changes = create_change_feed(
        spark, (1, "upsert", updated_row), (2, "delete", season("Cy", 1997, None))
    )
    snapshots.restate_snapshots(
        warehouse, seasons(spark), changes, PLAYER_SPEC, UPDATE_FEED_SPEC
    )
    unchanged_rows = [
        row for row in SEASONS if (row[0], row[6]) not in {("Ana", 1996), ("Cy", 1997)}
    ]
    for _ in range(2):
        assert to_multiset(
            snapshots.read_snapshots_with_archive(warehouse)
        ) == to_multiset(expected(spark, [*unchanged_rows, updated_row]))
        snapshots.archive_snapshots(warehouse, PLAYER_SPEC, last=2000, keep=2)


def test_rebuild_discards_existing_archive(spark, warehouse):
    snapshots.rebuild_snapshots(warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000)
    for _ in range(2):
        snapshots.archive_snapshots(warehouse, PLAYER_SPEC, last=2000, keep=2)
        snapshots.rebuild_snapshots(
            warehouse, seasons(spark, SEASONS[:3]), PLAYER_SPEC, 1996, 2000
        )
    snapshots.archive_snapshots(warehouse, PLAYER_SPEC, last=2000, keep=2)
    assert to_multiset(snapshots.read_snapshots_with_archive(warehouse)) == to_multiset(
        expected(spark, SEASONS[:3])
    )


def test_reclassification_preserves_label_constraint(spark, warehouse):
    table = snapshots.rebuild_snapshots(
        warehouse, seasons(spark), PLAYER_SPEC, 1996, 2000
    )
    snapshots.reclassify_snapshots(
        warehouse, table.read(), PLAYER_SPEC, SCORING_TIER_SPEC
    )
    with pytest.raises(ConstraintError, match="unknown_label"):
        table.overwrite(table.read().replace("star", "elite"))
