"""Rankings and correlations of popularity metrics within a single load."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS, STORE_METRICS
from playshelf.operators.ranking import top_n_per_group, with_running_totals
from playshelf.operators.spread import skew_join
from playshelf.plans.games import get_latest_games
from playshelf.plans.scores import filter_metric_records, pivot_scores, aggregate_scores
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_table, read_tables
from playshelf.sources.scratch import materialize


def store_leaderboards(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Rank the top catalogue games on each of the six store metrics."""
    return rank_top_store_games(
        *read_tables(spark, data_dir, "popularity_primitives", "games"), count
    )


def rank_top_store_games(
    popularity: DataFrame, games: DataFrame, count: int
) -> DataFrame:
    """Return the top games per store metric, ranking only games that are in the catalogue."""
    catalogue = get_latest_games(games, "name", "rating").withColumnRenamed(
        "id", "game_id"
    )
    scores = aggregate_scores(popularity, STORE_METRICS).join(catalogue, "game_id")
    top_games = top_n_per_group(
        scores, ["popularity_type"], [F.desc("score"), "game_id"], count
    )
    return top_games.select(
        "popularity_type", "position", "game_id", "name", "rating", "score"
    )


def store_relative_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's rank, percentile, share and cumulative share per store metric."""
    return compute_relative_ranks(read_table(spark, data_dir, "popularity_primitives"))


def compute_relative_ranks(popularity: DataFrame) -> DataFrame:
    """Return one row per store metric and game with a positive score. Ties share a rank."""
    scores = materialize(
        aggregate_scores(popularity.where("value > 0"), STORE_METRICS), "scores"
    )
    score_totals = scores.groupBy("popularity_type", "score").agg(
        F.count("*").alias("games"), F.sum("score").alias("scores")
    )
    running_totals = with_running_totals(
        score_totals, ["popularity_type"], [F.desc("score")], "games", "scores"
    )
    running_totals = running_totals.withColumn("n_rows", F.col("games"))
    return skew_join(
        scores, running_totals, ["popularity_type", "score"], ["game_id"]
    ).selectExpr(
        "popularity_type",
        "game_id",
        "score",
        "games_so_far - games + 1 AS score_rank",
        "(games_in_all - games_so_far + games) / games_in_all AS percentile",
        "score / scores_in_all AS share",
        "least(scores_so_far / scores_in_all, 1) AS cumulative_share",
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the ten popularity metrics across games."""
    return correlate_metrics(read_table(spark, data_dir, "popularity_primitives"))


def correlate_metrics(popularity: DataFrame) -> DataFrame:
    """Return the Pearson correlation of log scores per metric pair, over games that have both.

    The correlation is null with fewer than three games, or if either score is constant.
    """
    metrics = sorted(ALL_METRICS, key=lambda metric: metric.popularity_type)
    pairs = list(combinations([metric.popularity_type for metric in metrics], 2))
    log_scores = pivot_scores(
        filter_metric_records(popularity.where("value > 0"), metrics), metrics
    ).selectExpr(
        *[f"ln({metric.column}) AS log_{metric.popularity_type}" for metric in metrics]
    )
    # The pairs are fixed, so partial aggregation limits the shuffle to 45 rows per task.
    stack_args = ", ".join(f"{a}L, {b}L, log_{a}, log_{b}" for a, b in pairs)
    correlations = (
        log_scores.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (type_a, type_b, a, b)"
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("type_a", "type_b")
        .agg(
            F.expr("count(*) AS games"),
            F.when(
                F.expr("count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b)"),
                F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"),
            ).alias("correlation"),
        )
    )
    all_pairs = constant_rows(
        popularity.sparkSession, pairs, type_a="bigint", type_b="bigint"
    )
    return all_pairs.join(correlations, ["type_a", "type_b"], "left").fillna(
        0, ["games"]
    )
