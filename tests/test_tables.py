from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.basketball.model import DIMENSION_SPEC, STATE_SCHEMA
from annals.operators.constraints import ConstraintError
from annals.plans.states import recreate_states, write_states
from annals.sources.folders import Directory
from annals.sources.tables import TableSpec
from tests.helpers import to_multiset, list_files, create_df, rows_written, stopping_at

FIRST_PARTITION_ROWS = [("a", "star", True, 1), ("b", None, None, 1)]
SECOND_PARTITION_ROWS = [("a", "bad", False, 2)]


@pytest.fixture
def states(spark):
    return lambda rows: create_df(spark, rows, STATE_SCHEMA)


@pytest.fixture
def table(warehouse, states):
    empty_table = recreate_states(warehouse, STATE_SCHEMA, DIMENSION_SPEC)
    return empty_table.replace(
        states(FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS), [1, 2]
    )


def test_recreated_table_is_empty_with_expected_schema(warehouse, table):
    recreate_states(warehouse, STATE_SCHEMA, DIMENSION_SPEC)
    assert table.read().schema == STATE_SCHEMA
    assert (table.read().count(), table.partitions()) == (0, [])


def test_create_preserves_existing_table(table):
    assert to_multiset(table.create(table.layout).read()) == to_multiset(
        FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS
    )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.snapshots.read()


def test_partition_overwrite_is_idempotent_and_preserves_other_partitions(
    table, states
):
    original_files = table.read([1]).inputFiles()
    new_rows = [("c", "good", True, 2)]
    for _ in range(2):
        table.replace(states(new_rows), [2])
    assert to_multiset(table.read()) == to_multiset(FIRST_PARTITION_ROWS + new_rows)
    assert table.read([1]).inputFiles() == original_files


def test_empty_overwrite_clears_partitions_and_marks_them_complete(table, states):
    table.replace(states([]), [2, 3])
    assert (to_multiset(table.read()), table.partitions()) == (
        to_multiset(FIRST_PARTITION_ROWS),
        [1, 2, 3],
    )


def test_self_overwrite_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("isactive", F.lit(True)))
    assert to_multiset(snapshot_df) == to_multiset(
        FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS
    )
    assert to_multiset(table.read().select("isactive")) == to_multiset([(True,)] * 3)


@pytest.mark.parametrize("check_first", [False, True])
@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ((None, "bad", True, 2), "null_key"),
        (SECOND_PARTITION_ROWS[0], "repeated_key"),
        (("c", "Star", True, 2), "unknown_label"),
        (("c", "bad", True, 1), "partition"),
    ],
)
def test_rejected_write_reports_constraint_and_leaves_no_files(
    table, states, row, rule, check_first
):
    files_before = list_files(table.folder.path)
    with pytest.raises(ConstraintError, match=rule) as exc_info:
        table.replace(
            states([*SECOND_PARTITION_ROWS, row]), [2], check_first=check_first
        )
    assert exc_info.value.rule == rule
    assert list_files(table.folder.path) == files_before


def test_validated_write_reports_result(warehouse, table, states):
    result = write_states(warehouse, states(SECOND_PARTITION_ROWS * 2), 2)
    assert not result.accepted
    assert (result.rows_offered, result.broken_rule) == (2, "repeated_key")
    assert write_states(warehouse, states(SECOND_PARTITION_ROWS), 2).accepted


def test_append_rejects_existing_keys(table, states):
    with pytest.raises(ConstraintError, match="repeated_key"):
        table.append(states(SECOND_PARTITION_ROWS), batch=0)
    assert table.last_batch == -1
    table.append(states([("c", "bad", True, 2)]), batch=0)
    assert (table.read([2]).count(), table.last_batch) == (2, 0)


def test_columns_and_nested_fields_are_matched_by_name(spark, warehouse):
    spec = TableSpec(
        StructType.fromDDL("id long, items array<struct<low: int, high: int>>")
    )
    reordered_schema = "items array<struct<high: int, low: int>>, id int"
    input_df = create_df(spark, [([(9, 1), None], 5)], reordered_schema)
    table = warehouse.table("nested").overwrite(input_df, spec)
    assert to_multiset(table.read()) == to_multiset([(5, [(1, 9), None])])
    with pytest.raises(ConstraintError, match="columns"):
        table.overwrite(input_df.drop("id"))


def test_partition_values_may_be_null_or_need_escaping(spark, warehouse):
    rows = [(1, None), (2, "a/b=c"), (3, "100%"), (4, "[*]{x}")]
    input_df = create_df(spark, rows, "id int, label string")
    table = warehouse.table("labelled").overwrite(
        input_df, TableSpec(input_df.schema, "label")
    )
    assert to_multiset(table.read()) == to_multiset(rows)
    assert [to_multiset(table.read([label])) for _, label in rows] == [
        to_multiset([row]) for row in rows
    ]


def test_uncommitted_write_is_not_visible(table, states):
    with stopping_at("states"):
        table.replace(states([("z", "bad", True, 3)]), [1, 3])
    assert (to_multiset(table.read()), table.partitions()) == (
        to_multiset(FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS),
        [1, 2],
    )


def test_unused_folders_contain_exactly_the_unreferenced_data_files(table, states):
    assert table.unused_folders() == []
    table.replace(states(SECOND_PARTITION_ROWS), [2])
    with stopping_at("states"):
        table.replace(states(FIRST_PARTITION_ROWS), [1])
    unused_files = {
        file for folder in table.unused_folders() for file in list_files(folder)
    }
    active_files = {
        file
        for file in list_files(table.folder.path) - unused_files
        if file.suffix == ".parquet"
    }
    assert active_files == {
        Path(uri.removeprefix("file://")) for uri in table.read().inputFiles()
    }


def test_manifest_is_never_overwritten(spark, tmp_path):
    directory = Directory(spark, str(tmp_path))
    directory.add_text("1.json", "é")
    with pytest.raises(FileExistsError):
        directory.add_text("1.json", "other")
    assert (directory.names(), directory.read_text("1.json")) == (["1.json"], "é")


def test_upsert_writes_only_updated_inserted_and_deleted_rows(table, states):
    key = DIMENSION_SPEC.state_key
    changed_rows = [("a", "good", True, 1), ("c", "bad", True, 3)]
    with rows_written(table.folder.path) as written:
        table.upsert(states(changed_rows), key, withdrawn=states(SECOND_PARTITION_ROWS))
    assert len(written) == 3
    assert to_multiset(table.read()) == to_multiset(
        [*changed_rows, FIRST_PARTITION_ROWS[1]]
    )
    assert to_multiset(table.read([2])) == to_multiset([])
    with pytest.raises(ConstraintError, match="repeated_key"):
        table.upsert(states(SECOND_PARTITION_ROWS * 2), key)
    with pytest.raises(ConstraintError, match="repeated_key"):
        table.append(states(changed_rows[1:]))
    table.append(states(SECOND_PARTITION_ROWS)).replace(
        states(FIRST_PARTITION_ROWS), [1]
    )
    assert to_multiset(table.read()) == to_multiset(
        [*FIRST_PARTITION_ROWS, *SECOND_PARTITION_ROWS, changed_rows[1]]
    )


@pytest.mark.parametrize(("size", "whole_rewrite"), [(10, True), (50_000, False)])
def test_upsert_compaction_cost_scales_with_changed_data(
    spark, warehouse, monkeypatch, size, whole_rewrite
):
    monkeypatch.setattr("annals.sources.tables.UPSERTS_PER_COMPACTION", 3)
    df = spark.range(size, numPartitions=1).withColumn("turn", F.lit(0))
    table = warehouse.table("turns").overwrite(df, TableSpec(df.schema, key=("id",)))
    (base_file,) = table.read().inputFiles()
    for i in (1, 2, 3):
        updates_df = df.filter(F.col("id").isin(0, i)).withColumn("turn", F.lit(i))
        table.upsert(updates_df, ["id"], withdrawn=df.filter(F.col("id") == 3 + i))
    assert to_multiset(table.read().filter("id < 8")) == to_multiset(
        [(0, 3), (1, 1), (2, 2), (3, 3), (7, 0)]
    )
    files = table.read().inputFiles()
    assert (base_file not in files) == whole_rewrite
    assert len({Path(file).parent for file in files}) == (1 if whole_rewrite else 2)


def test_vacuum_respects_grace_period_and_skips_files_from_other_runs(table, states):
    other_run_dir = Path(table.folder.path, "write=of-another-run")
    other_run_dir.mkdir()
    snapshot_df = table.read()
    table.replace(states(SECOND_PARTITION_ROWS), [2])
    table.free_space(grace=timedelta(hours=1))
    assert (
        to_multiset(snapshot_df)
        == to_multiset(FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS)
        and len(table.unused_folders()) == 2
    )
    assert table.free_space() == [str(other_run_dir)]
    assert to_multiset(table.read()) == to_multiset(
        FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS
    )


def test_next_write_cleans_up_interrupted_write(table, states, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableSpec, "check", interrupt)
        table.append(states([("z", "bad", True, 3)]))
    assert table.unused_folders() and table.partitions() == [1, 2]
    table.append(states([("z", "bad", True, 3)]))
    assert table.unused_folders() == []


def test_registered_table_returns_current_rows_in_sql_until_dropped(
    spark, table, states
):
    def query_table():
        return spark.sql("SELECT * FROM named_states")

    table.register("named_states")
    for _ in range(2):
        table.replace(states(SECOND_PARTITION_ROWS), [2])
    assert query_table().dtypes == table.read().dtypes and to_multiset(
        query_table()
    ) == to_multiset(FIRST_PARTITION_ROWS + SECOND_PARTITION_ROWS)
    table.upsert(
        states([("a", "good", True, 1)]),
        DIMENSION_SPEC.state_key,
        states(SECOND_PARTITION_ROWS),
    )
    assert to_multiset(query_table()) == to_multiset(
        [("a", "good", True, 1), FIRST_PARTITION_ROWS[1]]
    )
    table.overwrite(states([]))
    assert query_table().isEmpty()
    table.overwrite(states(FIRST_PARTITION_ROWS))
    assert table.drop() == [] and not spark.catalog.tableExists("named_states")
    assert not any(file.suffix == ".parquet" for file in list_files(table.folder.path))
