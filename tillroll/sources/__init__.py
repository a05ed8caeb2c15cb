"""Readers and writers: Parquet tables, yearly sheets, CSV uploads, CSV export."""
