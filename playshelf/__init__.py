"""Spark jobs for a game catalogue: nightly ingestion, warehouse models, serving views, reports."""

__version__ = "0.1.0"
