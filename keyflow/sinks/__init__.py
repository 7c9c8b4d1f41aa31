"""Sinks: topics written as Parquet, printed lines, per-record actions, upserts."""
