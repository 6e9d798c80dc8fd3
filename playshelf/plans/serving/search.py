"""Batch title search for multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.text import title_matches
from playshelf.sources.inputs import read_table

# Default queries covering plain words, regex patterns, accents and a non-Latin script.
DEFAULT_SEARCHES = ("DRAGON", "r.d ", "^the .* of za", " (ii|[0-9]+):", "ÉLAN", "Тихая")


def title_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Run a batch of title searches with the same case-insensitive regex matching as the views."""
    return search_titles(read_table(spark, data_dir, "games"), searches)


def search_titles(
    games: DataFrame, searches: Sequence[str], literal: bool = False
) -> DataFrame:
    """Return distinct (search, id, name) matches. Scans once and shuffles only matching rows."""
    match_exprs = [
        F.when(title_matches(F.col("name"), search, literal), search)
        for search in searches
    ]
    exploded = games.select(
        F.explode(F.array(*match_exprs)).alias("search"), "id", "name"
    )
    return exploded.where("search IS NOT NULL").distinct()
