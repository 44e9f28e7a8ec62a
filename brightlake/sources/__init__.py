"""Scans and sources: Parquet tables, landed JSON files, change feeds, snapshots."""
