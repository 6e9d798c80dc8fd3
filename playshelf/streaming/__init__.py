"""Structured Streaming jobs that incrementally update stored tables.

Late data must never be dropped, so a watermark cannot be used to bound a state store. State is kept
in Parquet tables instead, and each batch reads and rewrites only the affected dates or buckets.
"""
