"""Tests for the fact versioning, star schema and erasure jobs, including failures and reruns."""

import pyarrow.parquet as pq
import pytest

from annals.basketball.model import (
    DIMENSION_SPEC,
    DIMENSION_SCHEMA,
    LINK_SCHEMA,
    PLAYER_SPEC,
    STATE_SCHEMA,
    UPDATE_SCHEMA,
    UPDATE_FEED_SPEC,
)
from annals.basketball.names import PLACEHOLDER_NAME, expand_player_aliases
from annals.operators.constraints import ConstraintError
from annals.operators.versions import as_of_change, build_row_versions
from annals.plans import fact_versions, flows
from annals.plans.erasure import erase_entities
from annals.plans.facts import store_raw_facts
from annals.plans.star import UNKNOWN_MEMBER, Star
from tests.helpers import to_multiset, list_files, create_df, rows_written, stopping_at
from tests.league import SEASONS, VERSION_2000, season, seasons

POINTS = [1.0, 2.0, 2.0, None, None, 2.0, 3.0, 3.0]
CHANGES = [
    (update_id, None, "delete" if pts is None else "upsert", *season("Ana", 1996, pts))
    for update_id, pts in enumerate(POINTS, 1)
]
VERSIONS = [
    (1, 1.0, None, 2, "replaced"),
    (2, 2.0, 2, 4, "deleted"),
    (3, 2.0, 6, 7, "replaced"),
    (4, 3.0, 7, None, "current"),
]
SELECTED_COLUMNS = [
    "version_no",
    "pts",
    "opened_by.update_id",
    "closed_by.update_id",
    "status",
]


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_row_versions_are_independent_of_chunk_size(spark, monkeypatch, chunk):
    monkeypatch.setattr("annals.operators.versions.CHANGES_PER_CHUNK", chunk)
    initial_df = seasons(spark, [season("Ana", 1996, 1.0)])
    versions = build_row_versions(
        initial_df, create_df(spark, CHANGES, UPDATE_SCHEMA), UPDATE_FEED_SPEC
    )
    assert to_multiset(versions.select(SELECTED_COLUMNS)) == to_multiset(VERSIONS)


def test_late_and_replayed_batches_produce_the_same_versions(spark, warehouse):
    def apply_batch(rows):
        fact_versions.apply_change_batch(
            warehouse, create_df(spark, rows, UPDATE_SCHEMA), UPDATE_FEED_SPEC, "load"
        )

    initial_df = seasons(spark, [season("Ana", 1996, 1.0)])
    table = fact_versions.store_initial_versions(
        warehouse, initial_df, UPDATE_SCHEMA, UPDATE_FEED_SPEC
    )
    apply_batch(CHANGES[::2])
    with stopping_at(fact_versions.VERSIONS):
        apply_batch(CHANGES[1::2])
    for _ in range(2):
        apply_batch(CHANGES[1::2])
        assert to_multiset(table.read().select(SELECTED_COLUMNS)) == to_multiset(
            VERSIONS
        )
    for update_id, points in [(0, [1.0]), (3, [2.0]), (4, []), (7, [3.0])]:
        assert [
            row.pts
            for row in as_of_change(table.read(), UPDATE_FEED_SPEC, update_id).collect()
        ] == points


def test_star_refresh_rekeys_only_affected_facts_and_recovers_from_failure(
    spark, warehouse
):
    intervals = [("a", "bad", True, 1, 1, 2), ("a", "star", True, 2, 2, 2)]
    fact_rows = [(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, None, 1)]
    star = Star(warehouse, DIMENSION_SPEC, "line_id", "season")
    star.build(
        create_df(spark, intervals, DIMENSION_SCHEMA),
        create_df(spark, fact_rows, "line_id int, player_name string, season int"),
    )
    before = dict(star.facts.read().select("line_id", "interval_id").collect())
    assert before[3] == before[4] == UNKNOWN_MEMBER
    states = create_df(
        spark, [("a", "bad", True, 2), ("a", "bad", True, 3)], STATE_SCHEMA
    )
    with stopping_at("star/members", after=True):
        star.refresh(states, 1, 3)
    with pytest.raises(ConstraintError, match="reference"):
        star.check_references()
    for rekeyed_line_ids in ([2, 3], []):
        with rows_written(warehouse.folder) as written:
            star.refresh(states, 1, 3)
        assert sorted(row["line_id"] for row in written) == rekeyed_line_ids
    after = dict(star.facts.read().select("line_id", "interval_id").collect())
    assert after == {1: before[1], 2: before[1], 3: before[1], 4: UNKNOWN_MEMBER}


def test_alias_expansion_is_transitive_but_skips_placeholder(spark):
    pairs = [
        ("Al", "Ana"),
        ("Al", "Ann"),
        ("Ann", PLACEHOLDER_NAME),
        (PLACEHOLDER_NAME, "Bo"),
        (None, "Cy"),
    ]
    links = create_df(
        spark,
        [(link_id, *pair, None) for link_id, pair in enumerate(pairs)],
        LINK_SCHEMA,
    )
    requested_df = create_df(
        spark, [("Ana",), ("Di",), (None,), (PLACEHOLDER_NAME,)], "player_name string"
    )
    assert to_multiset(expand_player_aliases(requested_df, links)) == to_multiset(
        [("Al",), ("Ana",), ("Ann",), ("Di",)]
    )


def test_erased_player_is_purged_from_all_files_and_not_reloaded(spark, warehouse):
    def load():
        store_raw_facts(warehouse, raw_df, PLAYER_SPEC)
        return flows.facts_to_dimension(
            warehouse, raw_df, PLAYER_SPEC, DIMENSION_SPEC, 1996, 2000
        )

    def erase():
        return erase_entities(
            warehouse, raw_df.filter("player_name = 'Ana'"), PLAYER_SPEC.keys
        )

    def read_names_on_disk():
        files = (
            file for file in list_files(warehouse.folder) if file.suffix == ".parquet"
        )
        rows = (
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        )
        return {row.get("player_name") for row in rows}

    raw_df = seasons(
        spark, [*SEASONS, season("Ana", None, 1.0), season(None, 1996, 1.0)]
    )
    load()
    all_names = read_names_on_disk()
    with stopping_at("snapshots"):
        erase()
    assert erase() == [] and read_names_on_disk() == all_names - {"Ana"}
    remaining_rows = [row for row in VERSION_2000 if row[0] != "Ana"]
    assert to_multiset(warehouse.dimension.read([2000])) == to_multiset(remaining_rows)
    with rows_written(warehouse.folder) as written:
        erase()
    assert not written
    assert load().erased == 4 and read_names_on_disk() == all_names - {"Ana"}
