"""Linear regression on features defined as SQL expressions."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# The exponential of anything within this bound is positive and finite.
_MAX_LOG = 700


def fit_linear(
    train: DataFrame,
    label: str,
    features: Mapping[str, str],
    ridge: float,
    prior: float = 0.0,
) -> dict[str, float]:
    """Fit a ridge regression and return the weights, keyed by feature name and INTERCEPT.

    Null features are treated as 0. If the training set is empty, the model predicts `prior`.
    """
    if train.isEmpty():
        return {INTERCEPT: prior}
    columns = [
        f"{_feature_sql(feature)} AS {name}" for name, feature in features.items()
    ]
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train.selectExpr(f"{label} AS label", *columns)
    )
    # Fits in one pass; LinearRegression finds the same weights but rescans the data for a summary.
    model = GeneralizedLinearRegression(family="gaussian", regParam=ridge).fit(vectors)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def predict_linear(weights: Mapping[str, float], features: Mapping[str, str]) -> Column:
    """Return the prediction as a native column expression that is never null."""
    fitted_features = [name for name in features if name in weights]
    terms = [
        f"{weights[name]!r}D * {_feature_sql(features[name])}"
        for name in fitted_features
    ]
    return F.expr(" + ".join([f"{weights[INTERCEPT]!r}D", *terms]))


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def clamped_exp(log_score: Column) -> Column:
    """Convert a predicted log score to a score that is always positive and finite."""
    return F.exp(clamp(log_score, -_MAX_LOG, _MAX_LOG))


def build_rmse_report(
    predictions: DataFrame, residual: str, baseline_residual: str
) -> DataFrame:
    """Return one row with the root mean squared error of a model and of its baseline."""
    return predictions.selectExpr(
        "count(*) AS tested",
        f"sqrt(avg(pow({residual}, 2))) AS error",
        f"sqrt(avg(pow({baseline_residual}, 2))) AS baseline_error",
    )


def _feature_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"
