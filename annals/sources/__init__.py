"""I/O for validated Parquet tables, scratch space, delimited text and file streams."""
