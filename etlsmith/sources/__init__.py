"""Batch readers: input tables, delimited text, JSON lines, Parquet, ORC, catalog tables."""
