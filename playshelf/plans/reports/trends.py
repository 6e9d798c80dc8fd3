"""Popularity trends across loads and days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS
from playshelf.operators.lookups import broadcast_if_small
from playshelf.operators.ranking import top_n_per_group, with_rank
from playshelf.plans.games import get_latest_load, number_loads
from playshelf.plans.scores import (
    SERIES_KEY,
    daily_scores,
    filter_metric_records,
    aggregate_scores,
)
from playshelf.sources.inputs import read_table, read_tables
from playshelf.sources.scratch import materialize

_CHART_KEY = ["load_id", "popularity_type"]

_BUCKETS_PER_RANK = 2


def popularity_movers(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Find the games with the largest rank gains and drops on each metric since the last load."""
    history, current_load = read_tables(
        spark, data_dir, "popularity_history", "popularity_primitives"
    )
    return find_biggest_movers(get_latest_load(history), current_load, count)


def find_biggest_movers(
    old_load: DataFrame, new_load: DataFrame, count: int
) -> DataFrame:
    """Return the largest rank changes per metric and direction, for games in both loads."""
    both_loads = old_load.withColumn("side", F.lit("old")).unionByName(
        new_load.withColumn("side", F.lit("new"))
    )
    scores = materialize(aggregate_scores(both_loads, ALL_METRICS, "side"), "scores")
    pivot_columns = {
        f"{side}_{measure}": F.expr(f"max({measure}) FILTER (WHERE side = '{side}')")
        for measure in ("score", "rank")
        for side in ("old", "new")
    }
    rank_changes = (
        with_rank(scores, ["side", "popularity_type"], ["score"])
        .groupBy("popularity_type", "game_id")
        .agg(*[column.alias(name) for name, column in pivot_columns.items()])
        .withColumn("places", F.expr("old_rank - new_rank"))
        .where("places != 0")
        .withColumn("direction", F.expr("if(places > 0, 'up', 'down')"))
    )
    group_keys = ["popularity_type", "direction"]
    top_movers = top_n_per_group(
        rank_changes, group_keys, [F.abs("places").desc(), "game_id"], count
    )
    return top_movers.select(
        *group_keys, "position", "game_id", *pivot_columns, "places"
    )


def popularity_trailing_average(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Compute a moving average of each game's popularity over calendar days, for trend charts."""
    return compute_trailing_means(
        read_table(spark, data_dir, "popularity_history"), days
    )


def compute_trailing_means(popularity: DataFrame, days: int) -> DataFrame:
    """Return daily scores with their trailing mean and previous-day score. Gaps are not filled.

    The window runs over daily scores, so even a hot series has at most one row per day.
    """
    # Ordering by the date column reuses the existing sort; range frames over dates require SQL.
    window_spec = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY score_date"
    trailing_window = (
        f"({window_spec} RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    )
    previous_day_window = f"({window_spec} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return daily_scores(popularity, by_series=True).selectExpr(
        "*",
        f"int(count(*) OVER {trailing_window}) AS days_present",
        f"avg(score) OVER {trailing_window} AS trailing_mean",
        f"max(score) OVER {previous_day_window} AS previous_day_score",
    )


def chart_streaks(
    spark: SparkSession, data_dir: str, chart_size: int = 100
) -> DataFrame:
    """Count the consecutive loads in which each game stayed on a metric's top-N chart."""
    return find_streaks(read_table(spark, data_dir, "popularity_history"), chart_size)


def find_streaks(history: DataFrame, chart_size: int) -> DataFrame:
    """Return one row per streak of consecutive loads with a game in a metric's top `chart_size`."""
    scores = aggregate_scores(
        _filter_chart_candidates(history, chart_size), ALL_METRICS, "load_id"
    )
    charts = top_n_per_group(
        scores, _CHART_KEY, [F.desc("score"), "game_id"], chart_size
    )
    # Both windows hold at most one row per load.
    is_last = F.lead("load_id").over(Window.orderBy("load_id")).isNull()
    series_window = Window.partitionBy("popularity_type", "game_id").orderBy(
        "load_number"
    )
    return (
        charts.join(number_loads(history).withColumn("is_last", is_last), "load_id")
        .withColumn(
            "loads_missed", F.col("load_number") - F.row_number().over(series_window)
        )
        .groupBy("popularity_type", "game_id", "loads_missed")
        .agg(
            F.expr("min(load_id) AS first_load_id"),
            F.expr("max(load_id) AS last_load_id"),
            F.expr("int(count(*)) AS loads"),
            F.expr("min(position) AS best_position"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
        .drop("loads_missed")
    )


def _filter_chart_candidates(history: DataFrame, chart_size: int) -> DataFrame:
    """Prune records that score too low for a chart, without shuffling the full history.

    Games are hashed into a fixed number of buckets. If `chart_size` buckets reach a threshold, at
    least that many distinct games do too, so records below it cannot qualify.
    """
    records = filter_metric_records(history, ALL_METRICS)
    bucket = F.pmod(F.hash("game_id"), _BUCKETS_PER_RANK * chart_size)
    bucket_maxima = records.groupBy(*_CHART_KEY, bucket).agg(
        F.max("value").alias("peak")
    )
    top_buckets = top_n_per_group(
        bucket_maxima, _CHART_KEY, [F.desc("peak")], chart_size
    )
    thresholds = top_buckets.where(F.col("position") == chart_size).selectExpr(
        *_CHART_KEY, "peak AS bar"
    )
    with_threshold = records.join(
        broadcast_if_small(materialize(thresholds, "chart-bars")), _CHART_KEY, "left"
    )
    return with_threshold.where("bar IS NULL OR value >= bar")
