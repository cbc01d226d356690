import json

import pytest

from annals.basketball.model import PLAYER_SPEC
from annals.cli import main
from annals.operators.constraints import ConstraintError
from annals.operators.cumulative import backfill
from annals.plans.dimension import PUBLISHED
from annals.plans.facts import DELIVERED
from annals.plans.snapshots import import_snapshots
from annals.queries.inputs import table_path
from tests.helpers import to_multiset
from tests.league import VERSION_1999, VERSION_2000, seasons


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("annals.cli.get_session", lambda: spark)


def test_builds_updates_and_publishes_warehouse(spark, warehouse, tmp_path, capsys):
    source_path = str(tmp_path / "seasons")
    seasons(spark).write.parquet(source_path)
    path_args = ["--source", source_path, "--target", warehouse.folder]
    main(["seasons-to-dimension", *path_args, "--first", "1996", "--last", "1999"])
    report = json.loads(capsys.readouterr().out)
    assert report == dict(
        accepted=12, quarantined=0, copies_removed=0, out_of_range=4, erased=0
    )
    main(["close-season", *path_args, "--season", "2000"])
    main(
        [
            "publish",
            "--target",
            warehouse.folder,
            "--version",
            "2000",
            "--name",
            "published",
        ]
    )
    assert spark.table("published").count() == len(VERSION_2000)
    assert to_multiset(warehouse.dimension.read([2000])) == to_multiset(VERSION_2000)
    assert warehouse.table(PUBLISHED).read().filter("is_current").count() == 6


def test_runs_individual_pipeline_steps(spark, warehouse, tmp_path):
    def run_command(command, **options):
        flags = (f"--{name}={value}" for name, value in options.items())
        main([command, f"--target={warehouse.folder}", *flags])

    seasons(spark).write.parquet(str(tmp_path / "seasons"))
    run_command("catch-up", source=tmp_path / "seasons", first=1996, last=2000)
    run_command("build-dimension", season=2000)
    run_command("roll-back", version=2000, season=1999)
    run_command("archive", last=2000, keep=1)
    assert to_multiset(warehouse.dimension.read()) == to_multiset(
        VERSION_1999 + VERSION_2000
    )
    assert warehouse.snapshots.read().count() == 6


def test_csv_files_are_ingested_once_and_usable_for_backfill(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for year in (1996, 1997):
        (landing_dir / f"{year}.csv").write_text(
            f"Ana,6-6,,,,,{year},70,21.5,,\r\nAna,too few\r\n"
        )
        main(["load-files", "--files", str(landing_dir), "--target", warehouse.folder])
    assert warehouse.table(DELIVERED).read().count() == 2
    assert warehouse.quarantined("lines").read().count() == 2
    path_args = ["--source", warehouse.path(DELIVERED), "--target", warehouse.folder]
    main(["backfill", *path_args, "--first", "1996", "--last", "1997"])
    assert to_multiset(
        warehouse.snapshots.read().select("scoring_class")
    ) == to_multiset([("star",)] * 2)


def test_query_does_not_overwrite_existing_output(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    command = ["query", "first_period", "--data", small_tables, "--output", output_path]
    main(command)
    assert spark.read.parquet(output_path).columns == ["first_season", "last_season"]
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_query_filters_by_player_and_season(spark, tmp_path):
    def run_query(query):
        path_args = ["--data", str(tmp_path), "--output", str(tmp_path / query)]
        main(["query", query, *path_args, "--season", "1998", "--player", "Di"])
        return spark.read.parquet(str(tmp_path / query))

    backfill(seasons(spark), PLAYER_SPEC, 1996, 2000).write.parquet(
        table_path(tmp_path, "players")
    )
    flattened_df = run_query("flatten_history").select("player_name", "season", "pts")
    assert to_multiset(flattened_df) == to_multiset(
        [("Di", 1997, 12.0), ("Di", 1998, 16.0)]
    )
    standing_df = run_query("league_standing_report").select(
        "season", "n_players", "pts_rank", "reb_rank"
    )
    assert to_multiset(standing_df) == to_multiset([(1997, 4, 3, 1), (1998, 3, 2, 1)])


def test_build_dimension_with_check_labels_rejects_unknown_class(spark, warehouse):
    invalid_df = backfill(seasons(spark), PLAYER_SPEC, 1996, 2000).replace(
        "star", "elite"
    )
    import_snapshots(warehouse, invalid_df, PLAYER_SPEC)
    with pytest.raises(ConstraintError, match="unknown_label"):
        main(
            [
                "build-dimension",
                "--target",
                warehouse.folder,
                "--season=2000",
                "--check-labels",
            ]
        )
    assert warehouse.dimension.read().isEmpty()
