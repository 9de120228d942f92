"""Readers and writers: parquet tables, CSV, workbooks, JDBC and result files."""
