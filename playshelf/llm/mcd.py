"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The MCD is the mean and covariance of the fixed-size subset of a group whose covariance has the
smallest determinant. It is fitted with concentration steps (Rousseeuw and Van Driessen 1999) from
two deterministic initial estimates, with ridge regularization to handle constant coordinates
(Boudt et al. 2020).

Each step is a single aggregation over all points. It sums their moments in narrow distance bins
(shells), so the closest subset can be selected without sorting or collecting the group. Coordinates
are integers, which makes the sums exact and the estimates independent of partitioning.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.llm.tasks import map_rows
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize

# Ridge regularization: a lower bound on each coordinate's standard deviation.
MIN_SPREAD = 16

# Number of distance bins per unit of ln(1 + squared distance).
NUM_SHELLS = 32

# A fit has converged when a step reduces ln(determinant) by less than this.
TOLERANCE = 0.02

# The final estimate uses all points within this distance quantile of the raw estimate.
REWEIGHTING_QUANTILE = 0.975

FITS_PER_TASK = 500

_FIT_SCHEMA = (
    "scope long, start int, n_rows long, settled boolean, "
    "centre array<double>, whitening array<double>, log_det double"
)


def fit_mcd(
    points: DataFrame, feature_cols: list[str], support_fraction: float, min_rows: int
) -> DataFrame:
    """Fit an MCD estimate for each `scope` with at least `min_rows` points.

    `points` must be materialized. Returns scope, n_rows, centre, whitening (the inverse Cholesky
    factor of the covariance, in row-major order) and log_det. `support_fraction` is the fraction of
    points used for the raw estimate; points tied at the cutoff get fractional weights.
    """
    n_features = len(feature_cols)
    products = [
        f"{a} * {b}"
        for a, b in itertools.combinations_with_replacement(feature_cols, 2)
    ]
    terms = ", ".join(f"sum({term})" for term in ["1", *feature_cols, *products])
    moment_sums = F.expr(f"array({terms})").alias("sums")
    sq_distance = squared_mahalanobis_distance(feature_cols)

    def initialize_fits(groups: Iterator[tuple]):
        for scope, moments, quartiles in groups:
            q1, median, q3 = np.array(quartiles).T
            iqr_estimate = median, np.diag(((q3 - q1) / 1.349) ** 2)
            for start, estimate in enumerate(
                [iqr_estimate, _mean_and_covariance(moments, n_features)]
            ):
                yield scope, start, moments[0], False, *_compute_fit_parameters(
                    *estimate
                )[:2], math.inf

    def run_concentration_step(fits: Iterator[tuple]):
        correction = _consistency_factor(support_fraction, n_features)
        for scope, start, prev_log_det, shells in fits:
            moments = np.array([shell["sums"] for shell in shells], float)
            counts = moments[:, 0]
            weights = (
                (support_fraction * counts.sum() - counts.cumsum()) / counts + 1
            ).clip(0, 1)
            mean, covariance = _mean_and_covariance(weights @ moments, n_features)
            *estimate, log_det = _compute_fit_parameters(mean, correction * covariance)
            has_converged = prev_log_det - log_det < TOLERANCE
            yield scope, start, int(counts.sum()), has_converged, *estimate, log_det

    def reweight(groups: Iterator[tuple]):
        correction = _consistency_factor(REWEIGHTING_QUANTILE, n_features)
        for scope, start, n_rows, moments in groups:
            mean, covariance = _mean_and_covariance(moments, n_features)
            yield scope, start, n_rows, True, *_compute_fit_parameters(
                mean, correction * covariance
            )

    quartiles = F.array(
        *(F.percentile(name, [0.25, 0.5, 0.75]) for name in feature_cols)
    )
    groups = points.groupBy("scope").agg(moment_sums, quartiles.alias("quartiles"))
    groups = groups.where(F.col("sums")[0] >= min_rows)
    active_fits = materialize(
        map_rows(groups, initialize_fits, _FIT_SCHEMA), "mcd-starts"
    )
    converged_fits = [active_fits.limit(0)]
    while n_active := active_fits.count():
        shells = (
            skew_join(points, active_fits, ["scope"], feature_cols)
            .groupBy(
                "scope",
                "start",
                F.floor(F.log1p(sq_distance) * NUM_SHELLS).alias("shell"),
            )
            .agg(F.max("log_det").alias("log_det"), moment_sums)
            .groupBy("scope", "start")
            .agg(
                F.max("log_det").alias("previous"),
                F.sort_array(F.collect_list(F.struct("shell", "sums"))).alias("shells"),
            )
            .coalesce(math.ceil(n_active / FITS_PER_TASK))
        )
        updated_fits = materialize(
            map_rows(shells, run_concentration_step, _FIT_SCHEMA), "mcd-step"
        )
        converged_fits.append(updated_fits.where("settled"))
        active_fits = updated_fits.where("NOT settled")

    best_fit = F.min_by(
        F.struct(*active_fits.columns), F.struct("log_det", "start")
    ).alias("best")
    raw_fits = (
        reduce(DataFrame.union, converged_fits)
        .groupBy("scope")
        .agg(best_fit)
        .select("best.*")
    )
    inliers = (
        skew_join(points, materialize(raw_fits, "mcd-raw"), ["scope"], feature_cols)
        .where(sq_distance <= chi_square_quantile(REWEIGHTING_QUANTILE, n_features))
        .groupBy("scope", "start", "n_rows")
        .agg(moment_sums)
    )
    return map_rows(inliers, reweight, _FIT_SCHEMA).drop("start", "settled")


def squared_mahalanobis_distance(feature_cols: list[str]) -> Column:
    """Return the squared Mahalanobis distance for rows already joined with their fit."""
    n_features = len(feature_cols)
    whitened = (
        " + ".join(
            f"whitening[{row * n_features + column}] * ({feature_cols[column]} - centre[{column}])"
            for column in range(row + 1)
        )
        for row in range(n_features)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = _chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(300 + 4 * dof))
    half = value / 2
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(fraction: float, n_features: int) -> float:
    """Return the covariance correction for normal data truncated to its central `fraction`."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )


def _mean_and_covariance(
    sums: list[float], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    means = np.array(sums[1:], float) / sums[0]
    second_moments = np.zeros((n_features, n_features))
    second_moments[np.triu_indices(n_features)] = second_moments.T[
        np.triu_indices(n_features)
    ] = means[n_features:]
    return means[:n_features], second_moments - np.outer(
        means[:n_features], means[:n_features]
    )


def _compute_fit_parameters(
    centre: np.ndarray, covariance: np.ndarray
) -> tuple[list, list, float]:
    cholesky_factor = np.linalg.cholesky(
        covariance + MIN_SPREAD**2 * np.eye(len(centre))
    )
    log_det = 2 * float(np.log(cholesky_factor.diagonal()).sum())
    return centre.tolist(), np.linalg.inv(cholesky_factor).ravel().tolist(), log_det
