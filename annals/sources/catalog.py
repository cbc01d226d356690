"""Registers tables as views in the Spark catalog.

Each view covers the directories that currently make up a table. Replacing a view is atomic, so
SQL readers never see a partial write. Dropping a view leaves the data files intact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def register_table_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: str | None,
    partitions_by_path: Mapping[str, Sequence[int | None]],
) -> None:
    """Creates or replaces the view ``name`` over the partitions in ``partitions_by_path``."""
    types = {
        _quote_identifier(field.name): field.dataType.simpleString() for field in schema
    }
    columns = ", ".join(
        f"CAST({column} AS {dtype}) AS {column}" for column, dtype in types.items()
    )
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in types.items()
    )
    queries = [f"SELECT {nulls} WHERE false"]
    for path, values in partitions_by_path.items():
        query = f"SELECT {columns} FROM parquet.{_quote_identifier(path)}"
        if partition_by:
            literals = ("NULL" if value is None else int(value) for value in values)
            predicates = (
                f"{_quote_identifier(partition_by)} <=> {value}" for value in literals
            )
            query += f" WHERE {' OR '.join(predicates)}"
        queries.append(query)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS {' UNION ALL '.join(queries)}"
    )


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {_quote_qualified_name(name)}")


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
