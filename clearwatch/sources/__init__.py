"""Readers and writers: stored Parquet tables, CSV layers and dBASE files."""
