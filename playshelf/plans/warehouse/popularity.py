"""Popularity models: one row per game with the scores from a single source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS
from playshelf.plans.scores import pivot_scores


def pivot_source_scores(
    popularity_df: DataFrame, *source_ids: int, per: tuple[str, ...] = ()
) -> DataFrame:
    """Pivot the given sources' scores, grouped by game_id (including null) and the `per` columns.

    Records are filtered by source only, so a game with only unknown types gets a row of nulls.
    """
    filtered_df = popularity_df.where(
        F.col("external_popularity_source").isin(*source_ids)
    )
    return pivot_scores(
        filtered_df, [m for m in ALL_METRICS if m.source in source_ids], *per
    )
