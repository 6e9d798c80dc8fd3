"""Aggregate popularity records into scores. A game's score on a metric is its maximum value.

To limit skew, each aggregation reduces a hot game's records to a few rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.metrics import Metric
from playshelf.operators.bounded_tasks import estimate_num_partitions
from playshelf.operators.floods import prune_skewed_groups
from playshelf.operators.latest import drop_sorted_repeats

# Columns that identify the time series of one game and metric.
SERIES_KEY = ["game_id", "source", "popularity_type"]


def filter_metric_records(
    popularity: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Return the records for the given metrics that have a non-null game id and value."""
    metric_filter = " OR ".join(f"({metric.condition})" for metric in metrics)
    return popularity.where(
        f"game_id IS NOT NULL AND value IS NOT NULL AND ({metric_filter})"
    )


def aggregate_scores(
    popularity: DataFrame, metrics: Sequence[Metric], *keys: str
) -> DataFrame:
    """Return one `score` per popularity_type, game_id and any additional grouping keys."""
    records = filter_metric_records(popularity, metrics)
    return records.groupBy(*keys, "popularity_type", "game_id").agg(
        F.max("value").alias("score")
    )


def pivot_scores(
    records: DataFrame, metrics: Sequence[Metric], *keys: str
) -> DataFrame:
    """Pivot `records` to one row per `keys` and game_id, with a score column per metric."""
    scores = [
        F.expr(f"max(value) FILTER (WHERE {m.condition}) AS {m.column}")
        for m in metrics
    ]
    return records.groupBy(*keys, "game_id").agg(*scores)


def with_scores(
    games: DataFrame, popularity: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Add a score column per metric to `games` with a left join on `id`."""
    scores = pivot_scores(filter_metric_records(popularity, metrics), metrics)
    return games.join(scores.withColumnRenamed("game_id", "id"), "id", "left")


def readings(popularity: DataFrame) -> DataFrame:
    """Rename the source column to `source` and drop records with a null series key or value."""
    renamed = popularity.withColumnRenamed("external_popularity_source", "source")
    return renamed.where(
        " AND ".join(f"{name} IS NOT NULL" for name in [*SERIES_KEY, "value"])
    )


def get_dated_readings(popularity: DataFrame) -> DataFrame:
    """Return the readings that have a timestamp, adding its UTC date as `score_date`."""
    timestamped = readings(popularity).where("calculated_at IS NOT NULL")
    return timestamped.withColumn("score_date", utc_date("calculated_at"))


def daily_scores(popularity: DataFrame, *, by_series: bool = False) -> DataFrame:
    """Return one `score` per series and day.

    With `by_series`, the result is partitioned by series and sorted by `score_date`, so a window
    over it needs no additional shuffle or sort.
    """
    dated_readings = get_dated_readings(popularity)
    daily_key = [*SERIES_KEY, "score_date"]
    if not by_series:
        return dated_readings.groupBy(*daily_key).agg(F.max("value").alias("score"))
    n_rows, candidates = prune_skewed_groups(dated_readings, daily_key, "value")
    repartitioned = candidates.repartition(
        estimate_num_partitions(popularity.sparkSession, n_rows), *SERIES_KEY
    )
    return drop_sorted_repeats(repartitioned, daily_key, "value").withColumnRenamed(
        "value", "score"
    )
