"""Predict user ratings from critic ratings, reviews, popularity and genres."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.json_text import id_array
from playshelf.metrics import NEGATIVE_REVIEWS, PLAYED, POSITIVE_REVIEWS, VISITS
from playshelf.operators.lookups import map_array_ids
from playshelf.plans.games import (
    HIGHEST_RATING,
    LOWEST_RATING,
    get_latest_games,
    valid_rating,
)
from playshelf.plans.learning.linear import (
    clamp,
    build_rmse_report,
    fit_linear,
    predict_linear,
)
from playshelf.plans.learning.saved import SavedModel
from playshelf.plans.scores import with_scores
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import materialize, output_folder

# Every fifth game is held out to measure the error.
TEST_SPLIT_MODULUS = 5

# Smoothing prior: estimate each genre's effect as if it had this many extra games with the mean rating.
_GENRE_PRIOR_GAMES = 20

_METRICS = (VISITS, PLAYED, POSITIVE_REVIEWS, NEGATIVE_REVIEWS)

_PASSTHROUGH_COLUMNS = (
    "rating_count",
    "aggregated_rating_count",
    "hypes",
    "first_release_date",
    "parent_game",
)

_NUMERIC_FEATURES = {
    "critics": "critic_rating",
    "critic_count": "ln(aggregated_rating_count)",
    "critics_by_count": "critic_rating * ln(aggregated_rating_count)",
    "user_count": "ln(rating_count)",
    "follows": "ln(hypes)",
    "released": "first_release_date",
    "visits": f"ln({VISITS.column})",
    "played": f"ln({PLAYED.column})",
    "approval": f"ln({POSITIVE_REVIEWS.column}) - ln({NEGATIVE_REVIEWS.column})",
}

_FEATURES = {
    **_NUMERIC_FEATURES,
    **{f"no_{name}": f"({expr}) IS NULL" for name, expr in _NUMERIC_FEATURES.items()},
    "is_add_on": "parent_game IS NOT NULL",
    "genre_sum": "aggregate(genres, 0D, (total, effect) -> total + effect)",
    "genre_mean": "aggregate(genres, 0D, (total, effect) -> total + effect / size(genres))",
}


def rating_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and predict user ratings, so that unrated games can be ranked too.

    The model is saved with its test RMSE and that of a baseline that always predicts the mean.
    """
    inputs = prepare_rating_inputs(
        *read_tables(spark, data_dir, "games", "popularity_primitives")
    )
    inputs = materialize(inputs, "rating-inputs")
    train = inputs.where("split = 'train'")
    saved_model = SavedModel(spark, output_folder(spark, output_dir), "ratings")
    model = fit_rating_model(train, saved_model.new_folder())
    predictions = predict_ratings(inputs, model)
    mean_rating = train.agg(F.avg("actual_rating")).scalar()
    test_predictions = predictions.where("split = 'test'").withColumn(
        "mean", mean_rating
    )
    report = build_rmse_report(
        test_predictions, "predicted_rating - actual_rating", "mean - actual_rating"
    )
    saved_model.publish(model, report)
    return predictions


def prepare_rating_inputs(games: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return one row per game with its split, validated rating and raw feature columns."""
    latest_games = get_latest_games(
        games, "rating", "aggregated_rating", "genres", *_PASSTHROUGH_COLUMNS
    )
    split = (
        F.when(valid_rating().isNull(), "unrated")
        .when(F.col("id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return with_scores(latest_games, popularity, _METRICS).select(
        F.col("id").alias("game_id"),
        split.alias("split"),
        valid_rating().alias("actual_rating"),
        valid_rating("aggregated_rating").alias("critic_rating"),
        F.array_distinct(id_array(F.col("genres"))).alias("genres"),
        *_PASSTHROUGH_COLUMNS,
        *[metric.column for metric in _METRICS],
    )


def fit_rating_model(train: DataFrame, model_dir: str) -> dict:
    """Write target-encoded genre effects to a new directory, then fit the weights using them."""
    deviation = F.col("actual_rating") - train.agg(F.avg("actual_rating")).scalar()
    effects = (
        train.select(F.explode("genres").alias("id"), deviation.alias("deviation"))
        .groupBy("id")
        .agg(F.expr(f"sum(deviation) / (count(*) + {_GENRE_PRIOR_GAMES}) AS effect"))
    )
    effects.write.parquet(model_dir)
    encoded_train = _with_genre_effects(train, model_dir)
    midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    weights = fit_linear(
        encoded_train, "actual_rating", _FEATURES, ridge=0.01, prior=midpoint
    )
    return {"weights": weights, "genre_effects": model_dir}


def predict_ratings(inputs: DataFrame, model: Mapping) -> DataFrame:
    """Apply a fitted or saved model to the output of `prepare_rating_inputs`."""
    predicted = clamp(
        predict_linear(model["weights"], _FEATURES), LOWEST_RATING, HIGHEST_RATING
    )
    return _with_genre_effects(inputs, model["genre_effects"]).select(
        "game_id", "split", "actual_rating", predicted.alias("predicted_rating")
    )


def _with_genre_effects(inputs: DataFrame, model_dir: str) -> DataFrame:
    """Replace genre ids with their effects, dropping ids not seen in training."""
    effects = inputs.sparkSession.read.schema("id bigint, effect double").parquet(
        model_dir
    )
    return map_array_ids(inputs, "genres", effects)
