"""Readers and writers for CSV folders, versioned Parquet tables, catalog tables and relational databases."""
