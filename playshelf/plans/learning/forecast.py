"""Forecast the site's scores one load ahead."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.metrics import SITE_METRICS
from playshelf.plans.learning.linear import (
    build_rmse_report,
    fit_linear,
    clamped_exp,
    predict_linear,
)
from playshelf.plans.learning.saved import SavedModel
from playshelf.plans.scores import aggregate_scores
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import materialize, output_folder

_KEY = ["game_id", "popularity_type"]

# Mean-reversion features: scores fluctuate around a slowly moving level and tend to return to it.
_FEATURES = {
    "to_mean": "mean_log - ln(score)",
    "to_young_mean": "(mean_log - ln(score)) / loads",
    "to_previous": "ln(previous_score) - ln(score)",
}


def popularity_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on past loads and return each game's forecast site scores with the latest actuals.

    The model is saved with its RMSE and that of a naive baseline that repeats the last score.
    """
    history, latest = read_tables(
        spark, data_dir, "popularity_history", "popularity_primitives"
    )
    steps = materialize(build_score_steps(history), "score-steps")
    train = steps.where("next_score IS NOT NULL")
    weights = fit_linear(train, "ln(next_score) - ln(score)", _FEATURES, ridge=1e-4)
    actual = aggregate_scores(latest.where("value > 0"), SITE_METRICS)
    forecasts = (
        forecast_scores(steps, weights)
        .join(actual, _KEY, "left")
        .selectExpr(*_KEY, "last_score", "score AS actual_score", "predicted_score")
    )
    report = build_rmse_report(
        forecasts.where("actual_score IS NOT NULL"),
        "ln(predicted_score) - ln(actual_score)",
        "ln(last_score) - ln(actual_score)",
    )
    SavedModel(spark, output_folder(spark, output_dir), "forecast").publish(
        weights, report
    )
    return forecasts


def build_score_steps(history: DataFrame) -> DataFrame:
    """Return each positive site score per load, with its historical features and the next score.

    The window holds one row per load, regardless of how many records a game has.
    """
    series_window = Window.partitionBy(*_KEY).orderBy("load_id")
    return aggregate_scores(history.where("value > 0"), SITE_METRICS, "load_id").select(
        *_KEY,
        "score",
        F.row_number().over(series_window).alias("loads"),
        F.avg(F.ln("score")).over(series_window).alias("mean_log"),
        F.lag("score").over(series_window).alias("previous_score"),
        F.lead("score").over(series_window).alias("next_score"),
    )


def forecast_scores(steps: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Apply fitted or saved weights to the last step of each series from `build_score_steps`."""
    predicted = clamped_exp(F.ln("score") + predict_linear(weights, _FEATURES))
    return steps.where("next_score IS NULL").select(
        *_KEY, F.col("score").alias("last_score"), predicted.alias("predicted_score")
    )
