"""Readers and writers for Parquet tables, CSV datasets, databases and upsertable tables."""
