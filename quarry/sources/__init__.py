"""Readers: Parquet tables, raw text formats and their validation."""
