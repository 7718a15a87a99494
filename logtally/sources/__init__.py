"""Readers and writers for log files, Parquet tables and CSV reports."""
