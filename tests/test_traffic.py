"""Jobs shuffle little beyond the affected rows and never broadcast unbounded data."""

from pyspark.sql import functions as F

from annals.basketball.model import (
    DIMENSION_SPEC,
    DIMENSION_SCHEMA,
    PLAYER_SPEC,
    STATE_SCHEMA,
    UPDATE_SCHEMA,
    UPDATE_FEED_SPEC,
)
from annals.models.next_period import predict_inactivity
from annals.operators.constraints import enforce_constraints
from annals.operators.sieve import build_key_filter, filtered_semi_join
from annals.plans.erasure import erase_entities
from annals.plans.fact_versions import apply_change_batch, store_initial_versions
from annals.plans.facts import (
    read_live_facts,
    merge_feed,
    store_correctable_facts,
    store_raw_facts,
    store_facts,
)
from annals.plans.intake import IngestionReport, validate_facts
from annals.plans.snapshots import rebuild_snapshots, restate_snapshots
from annals.plans.star import Star
from annals.queries.identity import namesake_split
from annals.queries.inputs import table_path
from annals.session import overriding
from annals.sources.deliveries import replay
from annals.sources.tables import TableSpec
from annals.streaming.upkeep import LIVE_SNAPSHOT, maintain_snapshot
from tests.helpers import to_multiset, create_df
from tests.league import season, seasons
from tests.traffic import (
    TOTAL_PADDING_BYTES,
    N_PLAYERS,
    ROOKIES,
    generate_padding,
    traffic,
)


def test_restatement_does_not_broadcast_all_player_seasons(
    spark, warehouse, monkeypatch
):
    # Simulate a large table, where rewritten rows far outnumber the key filter's bitmap words.
    monkeypatch.setattr("annals.operators.sieve.SIEVE_WORDS", 2**10)
    facts_df = seasons(spark, [season(name, 1996, 5.0) for name, *_ in ROOKIES])
    updates = [
        (i, None, "upsert", *season(f"P{i}", 1996, 9.0)) for i in range(N_PLAYERS)
    ]
    feed_df = create_df(spark, updates, UPDATE_SCHEMA)
    table = rebuild_snapshots(warehouse, facts_df, PLAYER_SPEC, 1996, 2022)
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "256k"}
    with overriding(spark, broadcast_conf), traffic(spark) as metrics:
        changes_df = restate_snapshots(
            warehouse, facts_df, feed_df, PLAYER_SPEC, UPDATE_FEED_SPEC
        )
        assert changes_df.count() == table.read().count() == 27 * N_PLAYERS
    assert metrics.most_broadcast_rows <= N_PLAYERS


def test_saturated_key_filter_stays_bounded_and_joins_stay_exact(
    spark, warehouse, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("annals.operators.sieve.SIEVE_WORDS", 2)
    base_df = create_df(
        spark, [(key, "old") for key in [None, *range(300)]], "key bigint, value string"
    )
    updates_df = create_df(
        spark, [(key, "new") for key in range(0, 300, 3)], "key int, value string"
    )
    assert build_key_filter(updates_df, ["key"]).count() == 2
    assert to_multiset(filtered_semi_join(base_df, updates_df, ["key"])) == to_multiset(
        (key, "old") for key in range(0, 300, 3)
    )
    table = (
        warehouse.table("values")
        .overwrite(base_df, TableSpec(base_df.schema))
        .upsert(updates_df, ["key"])
    )
    expected = [
        (None, "old"),
        *((key, "old" if key % 3 else "new") for key in range(300)),
    ]
    assert to_multiset(table.read()) == to_multiset(expected)


def test_erasure_does_not_shuffle_retained_rows(spark, warehouse, as_on_a_cluster):
    df = seasons(spark, ROOKIES)
    facts_table = store_facts(warehouse, df, PLAYER_SPEC)
    with traffic(spark) as metrics:
        raw_table = store_raw_facts(warehouse, df, PLAYER_SPEC)
        erase_entities(warehouse, seasons(spark, ROOKIES[:5]), PLAYER_SPEC.keys)
    assert (
        to_multiset(facts_table.read())
        == to_multiset(raw_table.read())
        == to_multiset(ROOKIES[5:])
    )
    assert metrics.shuffled_rows < N_PLAYERS / 4


def test_snapshot_write_does_not_sort_by_season(spark, warehouse):
    with traffic(spark) as metrics:
        table = rebuild_snapshots(warehouse, seasons(spark), PLAYER_SPEC, 1996, 2022)
    assert [table.read([year]).count() for year in (1996, 1997, 2022)] == [2, 4, 6]
    assert metrics.sorts and not any("current_season" in sort for sort in metrics.sorts)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_validating_unique_key_does_not_shuffle_key_values(spark):
    with traffic(spark) as metrics:
        enforce_constraints(seasons(spark, ROOKIES), ["college"], {"country": ["X"]})
    assert 0 < metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


def test_hash_collisions_are_not_treated_as_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda name, *_: F.length(name).cast("bigint"))
    enforce_constraints(seasons(spark), PLAYER_SPEC.fact_key, {})


def test_validation_does_not_shuffle_valid_rows_at_any_size(
    spark, warehouse, as_on_a_cluster
):
    raw_df = seasons(spark, [*ROOKIES, ROOKIES[1], season("P0", 1996, 6.0)])
    with traffic(spark) as metrics, validate_facts(
        warehouse, raw_df, PLAYER_SPEC, 1996, 1996
    ) as result:
        assert to_multiset(result.rows) == to_multiset(ROOKIES[1:])
    assert result.report == IngestionReport(
        accepted=N_PLAYERS - 1, quarantined=2, copies_removed=1
    )
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


def test_rows_with_unambiguous_names_are_shuffled_once(
    spark, tmp_path, as_on_a_cluster
):
    seasons(spark, ROOKIES).write.parquet(table_path(tmp_path, "player_seasons"))
    with traffic(spark) as metrics:
        assert len(namesake_split(spark, str(tmp_path)).collect()) == N_PLAYERS
    assert metrics.shuffled_bytes < 1.5 * TOTAL_PADDING_BYTES


def test_unambiguous_name_fast_path_matches_full_entity_resolution(
    spark, odd_tables, monkeypatch
):
    fast_path_rows = to_multiset(namesake_split(spark, odd_tables))
    monkeypatch.setattr("annals.operators.namesakes.MAX_ROWS_OF_PLAIN_NAME", 0)
    assert to_multiset(namesake_split(spark, odd_tables)) == fast_path_rows


def test_stream_shuffles_new_player_rows_once(spark, warehouse, as_on_a_cluster):
    stream = replay(seasons(spark, ROOKIES), batches=2)
    with traffic(spark) as metrics:
        maintain_snapshot(warehouse, stream, PLAYER_SPEC, 1996, 2000).awaitTermination()
    assert warehouse.table(LIVE_SNAPSHOT).read().count() == N_PLAYERS
    assert metrics.shuffled_bytes < 2 * TOTAL_PADDING_BYTES


def test_versions_of_unchanged_facts_are_not_shuffled(
    spark, warehouse, as_on_a_cluster
):
    feed_df = create_df(
        spark, [(1, None, "upsert", *season("P0", 1996, 9.0))], UPDATE_SCHEMA
    )
    with traffic(spark) as metrics:
        store_initial_versions(
            warehouse, seasons(spark, ROOKIES), UPDATE_SCHEMA, UPDATE_FEED_SPEC
        )
        versions_df = apply_change_batch(
            warehouse, feed_df, UPDATE_FEED_SPEC, "first"
        ).read()
    expected = [(1, "current", N_PLAYERS - 1), (1, "replaced", 1), (2, "current", 1)]
    assert to_multiset(
        versions_df.groupBy("version_no", "status").count()
    ) == to_multiset(expected)
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


def test_training_reads_only_materialized_examples(spark):
    second_season_rows = [season(f"P{i}", 1997, 7.0) for i in range(N_PLAYERS // 2)]
    with traffic(spark) as metrics:
        predictions = predict_inactivity(
            seasons(spark, ROOKIES + second_season_rows), PLAYER_SPEC, 1996, 1998
        ).collect()
    assert len(predictions) == len(second_season_rows) and all(
        0.45 < row.risk < 0.55 for row in predictions
    )
    assert metrics.most_input_bytes < 50 * N_PLAYERS


def test_refresh_shuffles_only_reassigned_facts(spark, warehouse, as_on_a_cluster):
    lines = [
        (i, "Ana", 1996 if i else 1997, generate_padding(i)) for i in range(N_PLAYERS)
    ]
    star = Star(warehouse, DIMENSION_SPEC, "line_id", "season")
    star.build(
        create_df(spark, [("Ana", "star", True, 1996, 1997, 1997)], DIMENSION_SCHEMA),
        create_df(
            spark, lines, "line_id bigint, player_name string, season int, note string"
        ),
    )
    with traffic(spark) as metrics:
        star.refresh(
            create_df(spark, [("Ana", "bad", True, 1997)], STATE_SCHEMA), 1996, 1997
        )
    class_counts_df = star.joined().groupBy("scoring_class").count()
    assert to_multiset(class_counts_df) == to_multiset(
        [("star", N_PLAYERS - 1), ("bad", 1)]
    )
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


def test_merge_feed_shuffles_only_affected_facts(spark, warehouse, as_on_a_cluster):
    feed_df = create_df(spark, [(1, None, "delete", *ROOKIES[0])], UPDATE_SCHEMA)
    store_correctable_facts(
        warehouse, seasons(spark, ROOKIES), feed_df, PLAYER_SPEC, UPDATE_FEED_SPEC
    )
    with traffic(spark) as metrics:
        merge_feed(warehouse, feed_df, PLAYER_SPEC, UPDATE_FEED_SPEC, "first")
        remaining_df = read_live_facts(warehouse, UPDATE_FEED_SPEC).drop(
            "update_id", "issued_at"
        )
        assert to_multiset(remaining_df) == to_multiset(ROOKIES[1:])
    assert metrics.shuffled_rows < N_PLAYERS / 4
