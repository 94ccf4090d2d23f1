"""Readers and writers: feed layouts, CSV, Parquet and JDBC."""
