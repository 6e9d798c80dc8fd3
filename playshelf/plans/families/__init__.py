"""Relationships between games: parent-child hierarchies, duplicates and similar games."""
