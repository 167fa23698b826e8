"""Readers and writers: Parquet tables, CSV export files, CSV reports."""
