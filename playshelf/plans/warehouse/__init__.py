"""Warehouse layer: source tables, the three models, data quality checks and the nightly run."""
