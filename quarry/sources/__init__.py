"""Readers and writers: Parquet tables, delimited text, CSV sinks."""
