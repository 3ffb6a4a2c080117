"""Minimum covariance determinant (MCD) estimates of centre and scatter for many cohorts at once, using only Spark SQL.

The MCD is the mean and covariance of the fixed-size subset of points with the smallest covariance determinant, which
makes it robust to outliers outside that subset. Starting from the medians, *concentration steps* refit on the points
nearest to the previous estimate until the determinant stops decreasing (Rousseeuw and Van Driessen, 1999). Ridge
regularisation keeps the scatter matrix invertible when most points have the same value in some dimension (Boudt,
Rousseeuw, Vanduffel and Verdonck, 2020).

Each step is one join and one aggregation. Points are pre-aggregated into narrow distance bins before the shuffle, so a
dominant cohort does not become a hot key, and the points are never sorted or collected to the driver.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.runtime import materialize, materialize_result

MAX_STEPS = 20

# The fit has converged when no cohort's log determinant changes by more than this.
_TOLERANCE = 0.02
# Each distance bin (the "shell" column) spans about 1% of the squared distance.
_BINS_PER_LOG_UNIT = 100
_NORMAL_INTERQUARTILE_RANGE = 1.349

# In-place Gauss-Jordan elimination. No pivoting is needed because the matrix is positive definite.
_MATRIX_INVERSE_SQL = """
    aggregate(
        sequence(0, size(scatter) - 1),
        struct(scatter AS m, 0D AS log_det),
        (at, k) -> struct(
            transform(at.m, (cells, i) -> transform(cells, (cell, j) -> CASE
                WHEN i = k THEN IF(j = k, 1, cell) / at.m[k][k]
                ELSE IF(j = k, 0, cell) - cells[k] * IF(j = k, 1, at.m[k][j]) / at.m[k][k] END)) AS m,
            at.log_det + ln(at.m[k][k]) AS log_det))"""


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Estimate the ``centre`` and ``precision`` (inverse scatter matrix) of the vectors ``x`` in each ``cohort``.

    ``min_stddevs`` gives a positive standard deviation per dimension; their squares form the ridge term. ``support``
    is the fraction of points used for the estimate. Points in the distance bin at the cutoff share the remaining
    weight equally. The scatter matrix is scaled to be a consistent estimator for normally distributed data.
    """
    if not 0.5 <= support < 1:
        raise ValueError(
            "The support must be at least a half and less than all of the points"
        )

    def run_iterations() -> DataFrame:
        estimate = _initialize_estimate(points, min_stddevs)
        for _ in range(MAX_STEPS):
            estimate = _run_concentration_step(points, estimate, min_stddevs, support)
            if estimate.filter(f"abs(log_det - last_log_det) > {_TOLERANCE}").isEmpty():
                break
        return estimate.select("cohort", "centre", "precision")

    return materialize_result(points.sparkSession, "mcd", run_iterations)


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance from ``x`` to ``centre`` using the ``precision`` matrix."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.abs(F.expr(" + ".join(terms)))


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(dimensions), 2))


def _initialize_estimate(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Build the initial estimate from the medians and a diagonal scatter matrix based on the interquartile ranges."""
    axes = range(len(min_stddevs))
    quartiles = (
        F.expr(f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 1000) AS q{i}")
        for i in axes
    )
    cohort_stats = points.groupBy("cohort").agg(
        *quartiles, F.lit(math.inf).alias("last_log_det")
    )
    scatter = {
        (i, i): f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}, 2)"
        for i in axes
    }
    return _build_estimate(
        cohort_stats, [f"q{i}[1]" for i in axes], scatter, min_stddevs
    )


def _run_concentration_step(
    points: DataFrame, estimate: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Recompute the mean and scatter from the ``support`` fraction of points nearest to ``estimate``."""
    dimensions = len(min_stddevs)
    moments = {f"m{i}": f"x[{i}]" for i in range(dimensions)}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dimensions)
    }
    distance_bins = (
        points.join(estimate, "cohort")
        .groupBy(
            "cohort",
            F.floor(F.log1p(squared_distance(dimensions)) * _BINS_PER_LOG_UNIT).alias(
                "shell"
            ),
        )
        .agg(
            F.count("*").alias("n"),
            F.max("log_det").alias("log_det"),
            *(
                F.expr(f"avg({moment_sql}) AS {name}")
                for name, moment_sql in moments.items()
            ),
        )
    )
    support_size_sql = f"ceil({support} * sum(n) OVER (PARTITION BY cohort))"
    preceding_count_sql = "(sum(n) OVER (PARTITION BY cohort ORDER BY shell) - n)"
    cohort_stats = (
        distance_bins.selectExpr(
            "*",
            f"greatest(0, least(n, {support_size_sql} - {preceding_count_sql})) AS taken",
        )
        .groupBy("cohort")
        .agg(
            F.max("log_det").alias("last_log_det"),
            *(
                F.expr(f"sum(taken * {name}) / sum(taken) AS {name}")
                for name in moments
            ),
        )
    )
    factor = _consistency_factor(dimensions, support)
    scatter = {
        (i, j): f"{factor}D * (m{i}_{j} - m{i} * m{j})"
        for i, j in _upper_triangle_indices(dimensions)
    }
    return _build_estimate(
        cohort_stats, [f"m{i}" for i in range(dimensions)], scatter, min_stddevs
    )


def _build_estimate(
    cohort_stats: DataFrame,
    centre: Sequence[str],
    scatter: dict[tuple[int, int], str],
    min_stddevs: Sequence[float],
) -> DataFrame:
    """Add the ridge term to ``scatter`` (given as an upper triangle) and invert the matrix.

    The result is materialized so that Spark knows its size.
    """

    def build_entry_sql(i: int, j: int) -> str:
        return f"{scatter.get((min(i, j), max(i, j)), 0)} + {min_stddevs[i] ** 2 if i == j else 0}D"

    axes = range(len(min_stddevs))
    matrix_sql = ", ".join(
        f"array({', '.join(build_entry_sql(i, j) for j in axes)})" for i in axes
    )
    estimate = cohort_stats.selectExpr(
        "cohort",
        "last_log_det",
        f"array({', '.join(centre)}) AS centre",
        f"array({matrix_sql}) AS scatter",
    )
    inverted = estimate.selectExpr(
        "* EXCEPT (scatter)",
        f"inline(array({_MATRIX_INVERSE_SQL})) AS (precision, log_det)",
    )
    return materialize(inverted.hint("rebalance"), "mcd-step")


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the MCD consistency correction factor (Croux and Haesbroeck, 1999).

    This is the ratio of the covariance of normally distributed data to that of its central ``support`` fraction.
    """
    grid = range(1, 1000 * (10 * dimensions + 50))
    quantile = (
        grid[
            bisect.bisect(
                grid,
                support,
                key=lambda step: _chi_squared_cdf(step / 1000, dimensions),
            )
        ]
        / 1000
    )
    return support / _chi_squared_cdf(quantile, dimensions + 2)


def _chi_squared_cdf(x: float, degrees_of_freedom: int) -> float:
    shape, half_x = degrees_of_freedom / 2, x / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(1000)
    )
