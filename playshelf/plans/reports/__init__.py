"""Analytical reports on genres, platforms, ratings, coming releases and popularity."""
