"""Ingest raw API responses into Parquet landing tables."""
