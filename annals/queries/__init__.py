"""Predefined jobs and reports over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new warehouse under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module that
computes the same results independently in DuckDB SQL, as a reference for the tests.
"""
