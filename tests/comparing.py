"""Helpers for comparing a DataFrame with a DuckDB query over the same input tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from annals.queries.inputs import SCHEMAS, table_path


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return conn


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a small relative tolerance; all other values must match exactly.
    """
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    sort_fields = sorted(actual.schema, key=lambda column: column.type == pa.float64())
    sort_keys = [(column.name, "ascending") for column in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, dtype in _get_column_types(actual):
        if dtype == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]
