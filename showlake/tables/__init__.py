"""Parquet tables in the Spark catalog: atomic overwrites, schema enforcement on write, merges and compaction."""
