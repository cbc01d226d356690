"""Test helpers for creating DataFrames, inspecting output and injecting write failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals.sources.folders import Directory


def create_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a Counter of tuples for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


@contextmanager
def rows_written(folder: str) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the rows of all newly added Parquet files."""
    existing_files, rows = list_files(folder), []
    yield rows
    for file in list_files(folder) - existing_files:
        if file.suffix == ".parquet":
            rows += pq.ParquetFile(file).read().to_pylist()


@contextmanager
def stopping_at(table: str, write: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a table's n-th commit and assert that it is raised."""
    original_add_text = Directory.add_text
    write_counter = count(1)

    def add_text_or_fail(directory: Directory, name: str, text: str) -> None:
        should_fail = (
            directory.path.endswith(f"warehouse/{table}/_manifests")
            and next(write_counter) == write
        )
        if after or not should_fail:
            original_add_text(directory, name, text)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with patch.object(Directory, "add_text", add_text_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
