"""Readers and writers for Parquet extracts, CSV files, the audit log and stored tables."""
