"""The dashboard model: one wide row per game with its labels, name lists and scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.dates import load_timestamp, utc_date
from playshelf.functions.text import cover_url
from playshelf.operators.hot_keys import find_hot_keys, is_hot, join_hot_rows
from playshelf.operators.lookups import broadcast_if_small
from playshelf.plans.games import status_id
from playshelf.plans.warehouse.descriptions import DASHBOARD_COLUMNS
from playshelf.plans.warehouse.facets import build_name_lists


def select_game_details(games: DataFrame) -> DataFrame:
    """Select the dashboard columns that depend only on the games source table.

    The distinct rows of these columns define the dashboard's grain; later joins only add columns.
    """
    return games.select(
        "id",
        "name",
        utc_date("first_release_date").alias("first_release_date"),
        "created_at",
        load_timestamp("load_id").alias("load_timestamp"),
        cover_url(F.col("cover.image_id")).alias("cover_url"),
        F.col("parent_game").alias("parent_game_id"),
        F.col("url").alias("site_url"),
        F.col("game_type").alias("game_type_id"),
        status_id(),
        "hypes",
        "rating",
        "rating_count",
        "total_rating",
        "total_rating_count",
        "aggregated_rating",
        "aggregated_rating_count",
    )


def assemble_dashboard(
    sources: Mapping[str, DataFrame], *scores: DataFrame
) -> DataFrame:
    """Build the dashboard by joining the source tables with the tables holding the ten scores.

    Details, name lists and scores are each shuffled once, by game id. Details and labels are
    deduplicated before joining, so the joins cannot reintroduce duplicates. The distinct versions
    of a hot id stay distributed across all tasks to avoid skew.
    """
    games = sources["games"]
    lookups = sources["genres"], sources["platforms"]
    scores = [score_df.withColumnRenamed("game_id", "id") for score_df in scores]
    hot_ids = find_hot_keys(games, "id")
    is_hot_id = is_hot("id", hot_ids)
    details = select_game_details(games.where(~is_hot_id)).repartition("id").distinct()
    dashboard = _join_by_id(
        details, build_name_lists(games.where(~is_hot_id), *lookups, []), *scores
    )
    if hot_ids:
        hot_names = build_name_lists(games.where(is_hot_id), *lookups, hot_ids)
        hot_lookup = _join_by_id(
            hot_names, *(score_df.where(is_hot_id) for score_df in scores)
        )
        hot_details = select_game_details(games.where(is_hot_id)).distinct()
        dashboard = dashboard.unionByName(join_hot_rows(hot_details, hot_lookup, "id"))
    return with_labels(dashboard, sources).select(*DASHBOARD_COLUMNS)


def with_labels(details: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Add the game type and status names to the output of `select_game_details`."""
    types = sources["game_types"].selectExpr(
        "id AS game_type_id", "type AS game_type_name"
    )
    statuses = sources["game_statuses"].selectExpr(
        "id AS game_status_id", "status AS game_status_name"
    )
    details_with_type = details.join(
        broadcast_if_small(types.distinct()), "game_type_id", "left"
    )
    return details_with_type.join(
        broadcast_if_small(statuses.distinct()), "game_status_id", "left"
    )


def _join_by_id(df: DataFrame, *right_dfs: DataFrame) -> DataFrame:
    for right_df in right_dfs:
        df = df.join(right_df, "id", "left")
    return df
