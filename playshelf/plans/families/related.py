"""Related games for each game's card."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators.ranking import top_n_per_group
from playshelf.operators.spread import skew_join
from playshelf.plans.games import get_latest_games, explode_known_ids, with_known_ids
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import materialize


def related_games(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """For each game, return the most-rated games with the same genres on a shared platform."""
    return find_related(
        *read_tables(spark, data_dir, "games", "genres", "platforms"), count
    )


def find_related(
    games: DataFrame, genres: DataFrame, platforms: DataFrame, count: int
) -> DataFrame:
    """Return each game's top related games by rating_count, with the number of shared platforms.

    Games are grouped by genre set and platform. Any game that outranks a related game in a shared
    group is either also related or the game itself. The top `count` related games are therefore in
    the top `count` + 1 of every shared group, so joining only those rows gives an exact result.
    """
    latest_games = get_latest_games(games, "genres", "platforms", "rating_count")
    with_genres = with_known_ids(latest_games, "genres", genres).where(
        "size(genres) > 0"
    )
    exploded = materialize(
        explode_known_ids(with_genres, "platforms", platforms, "platform"), "shelved"
    )
    keys = ["genres", "platform"]
    order_by = [F.desc("related_rating_count"), "related_id"]
    related = exploded.selectExpr(
        *keys, "id AS related_id", "rating_count AS related_rating_count"
    )
    top_games = materialize(
        top_n_per_group(related, keys, order_by, count + 1), "shelf-leaders"
    )
    # A game has few candidates, so one shuffle by game serves both the count and the ranking.
    candidates = (
        skew_join(exploded, top_games, keys, ["id"])
        .where("id != related_id")
        .repartition("id")
        .groupBy(F.col("id").alias("game_id"), "related_id", "related_rating_count")
        .agg(F.expr("int(count(*)) AS shared_platforms"))
    )
    return top_n_per_group(candidates, ["game_id"], order_by, count).select(
        "game_id", "position", "related_id", "related_rating_count", "shared_platforms"
    )
