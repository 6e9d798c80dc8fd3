"""Operators that turn raw text and web pages into training data for language models.

Each operator takes and returns DataFrames. `queries` applies them to the tables in a data folder.
"""
