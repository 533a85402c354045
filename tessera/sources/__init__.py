"""Readers and writers: declared table schemas, text, CSV, JSON, Parquet, file listings."""
