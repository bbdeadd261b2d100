"""Readers and writers: change topics, Parquet tables, key-range reads, CSV reports."""
