"""Readers and writers at the edges: Parquet tables, JDBC, JSON feeds, the lake."""
