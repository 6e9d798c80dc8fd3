"""Approximate aggregations over the popularity history using compact, mergeable sketches."""
