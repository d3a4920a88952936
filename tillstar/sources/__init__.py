"""Readers and writers: parquet tables, delimited master files, feed files,
JDBC and catalog tables."""
