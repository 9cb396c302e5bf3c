"""Data sources and sinks: Parquet folders, SQL databases and scratch space."""
