"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from annals.operators import skew
from annals.operators.sequences import collapse_runs, merge_sessions
from tests.helpers import to_multiset, create_df, get_physical_plan


@pytest.fixture
def skewed(spark):
    key = (
        F.when(F.col("id") < 2_000, 0)
        .when(F.col("id") < 2_900, F.col("id"))
        .cast("int")
    )
    return spark.range(3_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    rows = [(0, "a"), (0, "b"), (2_001, "c"), (None, "d"), (-1, "e")]
    return create_df(spark, rows, "key long, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_on_a_cluster, how):
    salted_df = skew.lookup_join(skewed, lookup, ["key"], how)
    assert to_multiset(salted_df) == to_multiset(skewed.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(skewed, lookup, as_on_a_cluster):
    joined_df = skew.lookup_join(skewed, lookup, ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_only_small_lookup_tables_are_broadcast(spark, skewed, lookup):
    assert "_salt" not in get_physical_plan(skew.lookup_join(skewed, lookup, ["key"]))
    large_lookup = spark.range(10**10).toDF("key")
    large_facts = spark.range(10**11).toDF("key")
    assert "SortMergeJoin" in get_physical_plan(
        skew.lookup_join(large_facts, large_lookup, ["key"])
    )


def test_hot_key_count_is_capped(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.range(1_000).select(F.floor(F.col("id") / 10).alias("key"))
    assert skew.find_hot_keys(df, ["key"]).count() == 3
    assert skew.lookup_join(df, df.distinct(), ["key"], "inner").count() == 1_000


@pytest.mark.parametrize("chance_of_change", [0.0, 0.01, 0.7])
def test_runs_are_merged_and_numbered_across_chunks(
    spark, as_on_a_cluster, chance_of_change
):
    rng, state, events = random.Random(0), None, []
    for index in range(900):
        state = (
            rng.choice(["x", "y", None]) if rng.random() < chance_of_change else state
        )
        key = rng.choice(["a", "hot", "hot", "hot", "hot", "z"])
        events.append((key, index // 200, index, state))
    expected = []
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        for index, (run, next_run) in enumerate(zip(runs, [*runs[1:], None])):
            next_start = next_run and next_run[0][1]
            expected.append(
                (key, index, run[0][3], run[0][1], run[-1][1], next_start, len(run))
            )
    df = create_df(spark, events, "key string, time int, id int, state string")
    assert to_multiset(
        collapse_runs(df, ["key"], ["time", "id"], "state")
    ) == to_multiset(expected)


def test_sessions_split_only_when_max_gap_is_exceeded(spark):
    def to_timestamp(days, microseconds=0):
        return datetime(2020, 9, 1) + timedelta(days=days, microseconds=microseconds)

    intervals = [
        (to_timestamp(0), to_timestamp(60)),
        (to_timestamp(20), to_timestamp(20)),
        (to_timestamp(74), to_timestamp(74)),
        (to_timestamp(88, 1), to_timestamp(88, 1)),
    ]
    schema = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, n int"
    sessions = create_df(spark, [("a", *interval, 1) for interval in intervals], schema)
    merged_df = merge_sessions(sessions, ["key"], timedelta(days=14), ["n"])
    assert to_multiset(merged_df) == to_multiset(
        [("a", to_timestamp(0), to_timestamp(74), 3), ("a", *intervals[-1], 1)]
    )
