"""Impute a game's missing scores from its observed scores.

`level` is a metric's mean log score, and `lead` is the mean-centred log score, ln(score) - level.
A single linear model predicts each of a game's centred scores from the mean of its other ones.
"""

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS, SITE, SITE_METRICS, STORE_METRICS, Metric
from playshelf.plans.learning.linear import (
    build_rmse_report,
    fit_linear,
    clamped_exp,
    predict_linear,
)
from playshelf.plans.learning.saved import SavedModel
from playshelf.plans.scores import filter_metric_records, pivot_scores
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize, output_folder

# Every tenth score is held out to measure the error.
TEST_SPLIT_MODULUS = 10

# "Near" scores come from the same source as the target, "far" scores from the other source. The
# weights of their centred means depend on whether each group has zero, one or several scores.
_CASES = {
    f"{near}_{far}": f"int(least(near_count, 2) = {near} AND least(far_count, 2) = {far})"
    for near in range(3)
    for far in range(3)
}
_FEATURES = {
    **{f"case_{case}": indicator for case, indicator in _CASES.items()},
    **{
        f"near_{case}": f"{indicator} * near_lead" for case, indicator in _CASES.items()
    },
    **{f"far_{case}": f"{indicator} * far_lead" for case, indicator in _CASES.items()},
    **{
        f"type_{m.popularity_type}": f"popularity_type = {m.popularity_type}"
        for m in ALL_METRICS
    },
    "site_near": "int(on_site) * near_lead",
    "site_far": "int(on_site) * far_lead",
}


def missing_score_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and estimate each of a game's ten scores from the rest to fill dashboard gaps.

    The model is saved with its test RMSE and that of a per-metric geometric mean baseline.
    """
    popularity = read_table(spark, data_dir, "popularity_primitives")
    games = materialize(pivot_positive_scores(popularity), "scores")
    log_means = _compute_mean_log_scores(games)
    train = _build_metric_features(games, log_means).where("split = 'train'")
    model = {
        "levels": log_means,
        "weights": fit_linear(train, "lead", _FEATURES, ridge=0.01),
    }
    estimates = estimate_scores(games, model)
    report = build_rmse_report(
        estimates.where("split = 'test' AND near_count + far_count > 0"),
        "ln(estimated_score) - ln(actual_score)",
        "level - ln(actual_score)",
    )
    SavedModel(spark, output_folder(spark, output_dir), "missing_scores").publish(
        model, report
    )
    return estimates.select(
        "game_id", "popularity_type", "split", "actual_score", "estimated_score"
    )


def pivot_positive_scores(popularity: DataFrame) -> DataFrame:
    """Pivot positive values to one row per game, with a score column per metric."""
    return pivot_scores(
        filter_metric_records(popularity.where("value > 0"), ALL_METRICS), ALL_METRICS
    )


def estimate_scores(games: DataFrame, model: Mapping) -> DataFrame:
    """Apply a fitted or saved model to `pivot_positive_scores` output, giving ten rows per game."""
    estimate = clamped_exp(F.col("level") + predict_linear(model["weights"], _FEATURES))
    return _build_metric_features(games, model["levels"]).withColumn(
        "estimated_score", estimate
    )


def _compute_mean_log_scores(games: DataFrame) -> dict[str, float]:
    """Compute each metric's mean log training score, defaulting to the other metrics' mean."""
    means = games.selectExpr(
        *[f"avg({_train_log_score_sql(m)}) AS {m.column}" for m in ALL_METRICS]
    ).first()
    fallback = fmean([mean for mean in means if mean is not None] or [0.0])
    return {
        name: fallback if mean is None else mean
        for name, mean in means.asDict().items()
    }


def _build_metric_features(
    games: DataFrame, log_means: Mapping[str, float]
) -> DataFrame:
    """Return one row per game and metric, aggregating the game's other centred training scores."""
    centred_scores = {
        m: f"{_train_log_score_sql(m)} - {log_means[m.column]!r}D" for m in ALL_METRICS
    }
    metric_structs = ", ".join(
        f"struct({m.popularity_type}L AS popularity_type, {m.source == SITE} AS on_site, "
        f"{log_means[m.column]!r}D AS level, {m.column} AS actual_score, {centred_scores[m]} AS lead)"
        for m in ALL_METRICS
    )
    site_stats = _sum_and_count_sql(
        "site", [centred_scores[metric] for metric in SITE_METRICS]
    )
    store_stats = _sum_and_count_sql(
        "store", [centred_scores[metric] for metric in STORE_METRICS]
    )
    return (
        games.selectExpr("*", *site_stats, *store_stats)
        .selectExpr("*", f"inline(array({metric_structs}))")
        .selectExpr(
            "*",
            "if(actual_score IS NULL, 'missing', if(lead IS NULL, 'test', 'train')) AS split",
            "if(on_site, site_count, store_count) - int(lead IS NOT NULL) AS near_count",
            "if(on_site, site_sum, store_sum) - coalesce(lead, 0) AS near_sum",
            "if(on_site, store_count, site_count) AS far_count",
            "if(on_site, store_sum, site_sum) AS far_sum",
        )
        .withColumn("near_lead", F.try_divide("near_sum", "near_count"))
        .withColumn("far_lead", F.try_divide("far_sum", "far_count"))
    )


def _sum_and_count_sql(prefix: str, exprs: Sequence[str]) -> list[str]:
    return [
        " + ".join(f"coalesce({expr}, 0)" for expr in exprs) + f" AS {prefix}_sum",
        " + ".join(f"int({expr} IS NOT NULL)" for expr in exprs)
        + f" AS {prefix}_count",
    ]


def _train_log_score_sql(metric: Metric) -> str:
    is_held_out = f"(pmod(game_id, {TEST_SPLIT_MODULUS}) + {metric.popularity_type}) % {TEST_SPLIT_MODULUS} = 0"
    return f"if({is_held_out}, NULL, ln({metric.column}))"
