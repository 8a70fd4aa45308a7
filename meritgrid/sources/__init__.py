"""Readers and writers for Parquet tables, report files, CSV lookups and relational databases."""
