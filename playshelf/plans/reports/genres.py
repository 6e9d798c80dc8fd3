"""Genre reports for the game catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.metrics import VISITS
from playshelf.operators.ranking import aggregate_median_and_sums, top_n_per_group
from playshelf.plans.games import (
    get_latest_games,
    explode_known_ids,
    is_rated,
    is_upcoming,
    resolve_report_date,
    valid_rating,
    with_known_ids,
)
from playshelf.plans.scores import with_scores
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_tables

# Weight, in votes, of the catalogue's mean rating in the Bayesian average.
PRIOR_VOTES = 10


def genre_summary(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Summarise each genre's game count, ratings, upcoming games and site visits."""
    tables = read_tables(spark, data_dir, "games", "genres", "popularity_primitives")
    return summarize_genres(*tables, resolve_report_date(today))


def summarize_genres(
    games: DataFrame, genres: DataFrame, popularity: DataFrame, today: date
) -> DataFrame:
    """Return one row per genre, including unused ones. A game counts fully in all its genres."""
    latest_games = get_latest_games(games, "genres", "rating", "first_release_date")
    scored_games = with_scores(latest_games, popularity, [VISITS])
    game_genres = explode_known_ids(scored_games, "genres", genres, "genre_id")
    genre_stats = aggregate_median_and_sums(
        game_genres.withColumn("rating", valid_rating()),
        ["genre_id"],
        "rating",
        games=F.lit(1),
        rating_sum="rating",
        upcoming_games=is_upcoming(today).cast("int"),
        visits_score=VISITS.column,
    )
    return genres.join(
        genre_stats, F.col("id") == F.col("genre_id"), "left"
    ).selectExpr(
        "id AS genre_id",
        "name AS genre_name",
        "coalesce(games, 0) AS games",
        "coalesce(count, 0) AS rated_games",
        "try_divide(rating_sum, count) AS mean_rating",
        "median AS median_rating",
        "coalesce(upcoming_games, 0) AS upcoming_games",
        "coalesce(visits_score, 0) AS visits_score",
    )


def top_rated_per_genre(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find each genre's top games by a weighted rating that adjusts for low vote counts."""
    return rank_top_games_by_genre(
        *read_tables(spark, data_dir, "games", "genres"), count
    )


def rank_top_games_by_genre(
    games: DataFrame, genres: DataFrame, count: int
) -> DataFrame:
    """Rank each genre's top games by Bayesian average, using the global mean rating as prior."""
    rated_games = get_latest_games(
        games, "name", "rating", "rating_count", "genres"
    ).where(is_rated() & (F.col("rating_count") >= 1))
    global_mean = rated_games.agg(F.avg("rating")).scalar()
    votes = F.col("rating_count")
    weighted_rating = (F.col("rating") * votes + global_mean * PRIOR_VOTES) / (
        votes + PRIOR_VOTES
    )
    game_genres = explode_known_ids(
        rated_games.withColumn("weighted_rating", weighted_rating),
        "genres",
        genres,
        "genre_id",
    )
    top_games = top_n_per_group(
        game_genres, ["genre_id"], [F.desc("weighted_rating"), "id"], count
    )
    return top_games.selectExpr(
        "genre_id",
        "position",
        "id AS game_id",
        "name",
        "rating",
        "rating_count",
        "weighted_rating",
    )


def genre_platform_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate genres and platforms. Subtotals and the grand total count each game once."""
    return tabulate_facets(
        *read_tables(spark, data_dir, "games", "genres", "platforms")
    )


def tabulate_facets(
    games: DataFrame, genres: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Aggregate game counts and ratings by genre and platform. A null id marks a total."""
    latest_games = get_latest_games(
        games, "genres", "platforms", "rating", "rating_count"
    )
    game_facets = with_known_ids(
        with_known_ids(latest_games, "genres", genres), "platforms", platforms
    )
    # Appending a null id counts each game once per subtotal, which avoids a distinct count.
    for array_column, id_column in (
        ("genres", "genre_id"),
        ("platforms", "platform_id"),
    ):
        ids_with_subtotal = F.when(
            F.size(array_column) > 0, F.array_append(array_column, None)
        )
        game_facets = game_facets.withColumn(id_column, F.explode(ids_with_subtotal))
    # A placeholder row guarantees a grand total even when no games qualify.
    placeholder_row = constant_rows(games.sparkSession, [(None,)], id="bigint")
    return (
        game_facets.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("genre_id", "platform_id")
        .agg(
            F.count("id").alias("games"),
            F.expr("coalesce(sum(rating_count), 0) AS user_ratings"),
            F.avg(valid_rating()).alias("mean_rating"),
        )
    )
