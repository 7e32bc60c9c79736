"""Readers and writers for CSV files, Parquet tables and SQL databases."""
