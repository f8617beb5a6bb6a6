"""Partitioned Parquet tables in Spark's catalog, and the folders that a run writes to."""
