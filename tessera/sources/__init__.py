"""Readers and writers: Parquet tables, CSV exports and JSON record payloads."""
