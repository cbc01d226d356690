"""Runner for streaming queries that apply micro-batches to warehouse tables."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from annals.plans.warehouse import PROGRESS, Warehouse
from annals.session import overriding
from annals.sources.scratch import ScratchSpace

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog after each
# batch. Values already set on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and partitioning options for a streaming query.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped;
    otherwise it processes the available data and exits. ``partitions`` sets the number of state
    partitions, which defaults to the session's shuffle partitions and is fixed across restarts.
    """

    every: str | None = None
    partitions: int | None = None


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` per micro-batch, checkpointing under ``name``.

    After a restart the last batch may be replayed with the same id. Each batch is materialized to
    scratch space, so repeated reads do not recompute it.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            process_batch(scratch.keep(batch_df), batch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(materialize_and_process)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"{PROGRESS}/{name}"))
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    conf = {key: spark.conf.get(key, value) for key, value in STATE_STORE_CONF.items()}
    if options.partitions:
        conf["spark.sql.shuffle.partitions"] = str(options.partitions)
    # A query copies the session config on start, so the overrides can be reverted afterwards.
    with _start_lock, overriding(spark, conf):
        return writer.start()
