"""Stored tables: month-partitioned Parquet written with per-partition overwrite."""
