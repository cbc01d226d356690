"""Helpers for reading documents and running the corpus operators' Arrow code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals.operators.skew import lookup_join
from annals.sources.scratch import create_shared_directory

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

# Shuffle files are no longer needed once a step is materialized in the shared directory. Without
# this setting they stay on executor disks until the application runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def row_key(documents: DataFrame) -> Column:
    """Hash id and text into a key that tolerates null or reused ids. Identical rows share a key."""
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    return F.xxhash64(documents["doc_id"].cast("bigint"), text)


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``key`` to avoid column name collisions."""
    return documents.select(row_key(documents).alias("key"), F.struct("*").alias("row"))


def join_on_key(
    df: DataFrame, lookup_df: DataFrame, how: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Run ``lookup_join`` on ``key``, salting by partition as rows sharing a key are duplicates."""
    return lookup_join(df, lookup_df, ["key"], how, hot_keys, spread=())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists or arrays keyed by column name."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply_with_schema, schema)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that they can import it without installing it."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    directory = create_shared_directory(spark, "code")
    directory.add_bytes(f"{directory.name}.zip", buffer.getvalue())
    sc.addPyFile(f"{directory.uri}/{directory.name}.zip")
    _contexts_with_package.add(sc)
