"""Strict CSV parsing with one record per line.

Spark's CSV reader tolerates stray quotes and padded numbers, and does not report why it rejected a
line. This parser assigns every line a status, and a malformed line never affects the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegerType, StructField, StructType

from annals.functions.predicates import any_null, any_of
from annals.functions.text import DECIMAL_NUMBER_PATTERN, WHOLE_NUMBER_PATTERN

STATUS_COLUMN = "status"
BLANK = "blank"
HEADER = "header"
MALFORMED = "malformed"
NO_KEY = "no_key"
LOADED = "loaded"

# Possessive quantifiers prevent backtracking, keeping matching linear on long or malformed lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads text files as one ``raw_line`` per row, with the full source path in ``file_name``."""
    file_name = F.col("_metadata.file_path").alias("file_name")
    return spark.read.text(path).select(file_name, F.col("value").alias("raw_line"))


def parse_lines(
    lines: DataFrame, text_col: str, schema: StructType, key_cols: Sequence[str]
) -> DataFrame:
    """Adds a status and the typed ``schema`` columns, which are null except on ``loaded`` lines.

    Fields may be enclosed in double quotes, with inner quotes doubled. Empty fields are null
    and whitespace is not trimmed. The status is the first match among ``blank``, ``header``,
    ``malformed`` (stray quotes, wrong field count or invalid number), ``no_key`` and ``loaded``.
    """
    line = F.col(text_col)
    record_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed = lines.withColumn(
        "_tokens", F.when(line.rlike(record_pattern), tokens)
    ).withColumns(
        {
            name: _unquote(F.get("_tokens", index))
            for index, name in enumerate(schema.names)
        }
    )
    status = (
        F.when(line.isNull() | (line == ""), BLANK)
        .when(line == ",".join(schema.names), HEADER)
        .when(F.col("_tokens").isNull() | any_of(map(_cast_fails, schema)), MALFORMED)
        .when(any_null(key_cols), NO_KEY)
        .otherwise(LOADED)
    )
    is_loaded = F.col(STATUS_COLUMN) == LOADED
    typed_cols = (
        F.when(is_loaded, F.col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in schema
    )
    return parsed.withColumn(STATUS_COLUMN, status).select(
        *lines.columns, STATUS_COLUMN, *typed_cols
    )


def _unquote(token: Column) -> Column:
    unquoted = F.replace(
        token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(token.isin("", '""'), None)
        .when(token.startswith('"'), unquoted)
        .otherwise(token)
    )


def _cast_fails(item: StructField) -> Column:
    value = F.col(item.name)
    if isinstance(item.dataType, IntegerType):
        return ~value.rlike(WHOLE_NUMBER_PATTERN)
    if isinstance(item.dataType, FractionalType):
        return ~value.rlike(DECIMAL_NUMBER_PATTERN)
    return value.isNotNull() & value.try_cast(item.dataType).isNull()
