"""Helpers and synthetic data for measuring Spark input, shuffle, sort and broadcast metrics."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from hashlib import shake_128
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from tests.league import season

N_PLAYERS = 2_000
PADDING_BYTES = 512
TOTAL_PADDING_BYTES = N_PLAYERS * PADDING_BYTES


def generate_padding(seed: int) -> str:
    """Return text that resists compression, so shuffle size shows how often full rows are shuffled."""
    return shake_128(str(seed).encode()).hexdigest(PADDING_BYTES // 2)


ROOKIES = [
    season(f"P{i}", 1996, 5.0, college=generate_padding(i)) for i in range(N_PLAYERS)
]


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_broadcast_rows: int = 0
    most_input_bytes: int = 0
    sorts: list[str] = field(default_factory=list)


@contextmanager
def traffic(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the jobs run in the block, populated from an event log after it exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        _accumulate_metrics(
            metrics, map(json.loads, Path(log_dir, "events").read_text().splitlines())
        )


def _accumulate_metrics(metrics: ExecutionMetrics, events: Iterator[dict]) -> None:
    broadcast_accumulator_ids = set()
    for event in events:
        for node in (
            _iter_plan_nodes(event["sparkPlanInfo"]) if "sparkPlanInfo" in event else ()
        ):
            accumulator_ids = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            if node["nodeName"] == "BroadcastExchange":
                broadcast_accumulator_ids.add(accumulator_ids["number of output rows"])
            if node["nodeName"] == "Sort":
                metrics.sorts.append(node["simpleString"])
        for accumulator_id, value in event.get("accumUpdates", ()):
            if accumulator_id in broadcast_accumulator_ids:
                metrics.most_broadcast_rows = max(metrics.most_broadcast_rows, value)
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            bytes_read = task_metrics["Input Metrics"]["Bytes Read"]
            metrics.most_input_bytes = max(metrics.most_input_bytes, bytes_read)


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
