"""Compare user ratings with store reviews and critic ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.metrics import NEGATIVE_REVIEWS, POSITIVE_REVIEWS
from playshelf.operators.ranking import aggregate_median_and_sums, top_n_per_group
from playshelf.plans.games import get_latest_games, is_rated, rating_band
from playshelf.plans.scores import with_scores
from playshelf.sources.inputs import read_table, read_tables

# With fewer user ratings than this, the gap between users and critics is mostly noise.
MIN_USER_RATINGS = 10


def review_sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store's positive and negative reviews agree with the user ratings."""
    return summarize_approval_by_band(
        *read_tables(spark, data_dir, "games", "popularity_primitives")
    )


def summarize_approval_by_band(games: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the mean, median and pooled share of positive reviews per ten-point rating band."""
    rated_games = get_latest_games(games, "rating").where(is_rated())
    reviewed_games = (
        with_scores(rated_games, popularity, [POSITIVE_REVIEWS, NEGATIVE_REVIEWS])
        .select(
            rating_band().alias("rating_band"),
            F.col(POSITIVE_REVIEWS.column).alias("positive"),
            F.col(NEGATIVE_REVIEWS.column).alias("negative"),
        )
        .where("positive >= 0 AND negative >= 0 AND positive + negative > 0")
        .withColumn("approval", F.expr("positive / (positive + negative)"))
    )
    sums = {f"{name}_sum": name for name in ("approval", "positive", "negative")}
    return aggregate_median_and_sums(
        reviewed_games, ["rating_band"], "approval", **sums
    ).selectExpr(
        "rating_band",
        "count AS games",
        "approval_sum / count AS mean_approval",
        "median AS median_approval",
        "positive_sum / (positive_sum + negative_sum) AS pooled_approval",
    )


def critic_user_gap(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find, for each release year, the games on which users and critics disagree most."""
    return find_largest_rating_gaps(read_table(spark, data_dir, "games"), count)


def find_largest_rating_gaps(games: DataFrame, count: int) -> DataFrame:
    """Return each year's games with the largest user-critic rating gaps in each direction."""
    rating_columns = (
        "rating",
        "rating_count",
        "aggregated_rating",
        "aggregated_rating_count",
    )
    rating_gaps = (
        get_latest_games(games, "name", "first_release_date", *rating_columns)
        .where(is_rated() & is_rated("aggregated_rating"))
        .where(f"rating_count >= {MIN_USER_RATINGS} AND aggregated_rating_count >= 1")
        .where("first_release_date IS NOT NULL AND rating != aggregated_rating")
        .withColumn("release_year", F.year(utc_date("first_release_date")))
        .withColumn("gap", F.expr("rating - aggregated_rating"))
        .withColumn("favoured_by", F.expr("if(gap > 0, 'users', 'critics')"))
    )
    group_keys = ["release_year", "favoured_by"]
    return top_n_per_group(
        rating_gaps, group_keys, [F.abs("gap").desc(), "id"], count
    ).selectExpr(
        *group_keys,
        "position",
        "id AS game_id",
        "name",
        "rating",
        "aggregated_rating",
        "gap",
    )
