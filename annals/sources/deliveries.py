"""Streaming sources backed by directories of Parquet files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annals.operators.skew import estimated_bytes
from annals.sources.scratch import create_shared_directory


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Streams existing and newly arriving Parquet files from a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batches: int = 3,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Replays a table's existing files as a stream, targeting ``batches`` or more micro-batches.

    The table is first copied into smaller files only if it has fewer than ``batches`` files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < batches:
        return replay(df, batches)
    batch_bytes = min(ceil(estimated_bytes(df) / batches), max_batch_bytes)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Streams a copy of ``df`` in about ``batches`` micro-batches to replay historical data."""
    spark = df.sparkSession
    directory = create_shared_directory(spark, "replay")
    df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(
        directory.path
    )
    return read_file_stream(
        spark, directory.path, df.schema, ceil(len(directory.names()) / batches)
    )
