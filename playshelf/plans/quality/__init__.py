"""Data quality reports on landed tables: rule violations, duplicate ids and dangling references."""
