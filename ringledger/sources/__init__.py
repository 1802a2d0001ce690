"""Readers and writers for source tables, JSON feeds, CSV files and the transactional Parquet store."""
