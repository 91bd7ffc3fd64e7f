"""Readers for JSON files and Parquet tables, all with fixed schemas."""
