"""Readers and writers for Parquet tables, CSV extracts, databases and the warehouse."""
