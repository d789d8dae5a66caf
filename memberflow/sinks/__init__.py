"""Sinks: plain Parquet table writers and stores that support multi-table commits."""
