"""Minimum-covariance-determinant (MCD) estimation for many groups at once, in pure Spark SQL.

A concentration step (Rousseeuw and Van Driessen, 1999) refits the estimate on the points nearest to
the current one, which lowers the determinant. Here each step is an aggregation: points are summed
into narrow distance bins, and the nearest bins are combined. A group's points are therefore never
sorted or collected, and the estimates stay in a DataFrame regardless of their number.

Points have the columns ``stratum`` and ``x0``, ``x1``, ... An estimate has the means ``m0``,
``m1``, ... and the entries ``l0_0``, ``l1_0``, ... of the Cholesky factor of its covariance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log

from stallwatch.cluster.workspace import materialize_with_metrics
from stallwatch.functions import fields, literal, measures, over
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.operators.ordering import top_k

# About 15 MB of estimates. Larger tables use a shuffle join that salts the large strata.
_MAX_BROADCAST_ESTIMATES = 50_000
_DISTANCE_BINS_PER_LOG_UNIT = 24
_BINS_PER_FLOOR = 2
_REWEIGHTING_COVERAGE = 0.975
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class ConcentrationSettings:
    """Settings for the MCD concentration steps.

    Attributes:
        support: Fraction of a stratum used for its raw estimate; the rest may be outliers.
        tolerance: Iteration stops once no log determinant changes by more than this value.
    """

    support: float = 0.6
    max_steps: int = 12
    tolerance: float = 0.02


@dataclass(frozen=True)
class CovarianceEstimates:
    """A materialized table of ``count`` estimates for ``width``-dimensional points."""

    table: DataFrame
    count: int
    width: int

    def with_distance(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join each point to its stratum's estimates and add Mahalanobis ``squared_distance``."""
        if self.count <= _MAX_BROADCAST_ESTIMATES:
            joined_df = points.join(broadcast(self.table), "stratum", how)
        else:
            joined_df = skew_aware_lookup_join(points, self.table, "stratum", how)
        whitened = {
            f"z{i}": f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i}"
            for i in range(self.width)
        }
        squared_norm = " + ".join(f"{name} * {name}" for name in whitened)
        return joined_df.selectExpr(
            "*", *fields(**whitened, squared_distance=squared_norm)
        )


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    settings: ConcentrationSettings = ConcentrationSettings(),
) -> CovarianceEstimates:
    """Fit a reweighted MCD estimate for each stratum, using all of its points.

    Median-based and mean-based initial estimates are refined in parallel, and the one with the
    lower determinant is selected. Each dimension's variance is increased by the square of its entry
    in ``floors``, which keeps the covariance non-singular when most points share a value.
    ``points`` is scanned once per step, so it should be a materialized table or a cheap projection
    of one.
    """
    estimates, _ = _factorize_and_store(
        _compute_initial_estimates(points, floors), floors
    )
    for _ in range(settings.max_steps):
        estimates, max_change = _factorize_and_store(
            _run_concentration_step(points, estimates, settings.support), floors
        )
        if max_change <= settings.tolerance:
            break

    best_df = top_k(
        estimates.table, "place", ["stratum"], ["round(log_det, 9)", "start"], 1
    )
    cutoff = chi_square_quantile(_REWEIGHTING_COVERAGE, len(floors))
    distances_df = CovarianceEstimates(
        best_df, estimates.count, len(floors)
    ).with_distance(points)
    moments_df = _sum_moments(
        distances_df.filter(f"squared_distance <= {literal(cutoff)}"), len(floors)
    )
    return _factorize_and_store(
        _compute_covariance(moments_df, len(floors), _REWEIGHTING_COVERAGE), floors
    )[0]


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = degrees_of_freedom / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(500)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        if chi_square_cdf(middle, degrees_of_freedom) < probability:
            low = middle
        else:
            high = middle
    return high


def _lower_triangle_indices(width: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(width) for j in range(i + 1)]


def _build_moment_expressions(width: int) -> dict[str, str]:
    """Build the per-point SQL terms that sum to the count and the first and second moments."""
    first_moments = {f"s{i}": f"x{i}" for i in range(width)}
    return (
        {"n": "1D"}
        | first_moments
        | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(width)}
    )


def _compute_initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute two diagonal initial estimates per stratum from per-dimension histograms."""
    width, keys = len(floors), ["stratum", "axis"]
    bin_widths = [literal(floor / _BINS_PER_FLOOR) for floor in floors]
    binned_values = ", ".join(
        f"rint(x{i} / {bin_width}) * {bin_width}"
        for i, bin_width in enumerate(bin_widths)
    )
    quartiles = {f"q{k}": f"min(if(below >= {k / 4}, value, NULL))" for k in (1, 2, 3)}
    axis_stats_df = (
        points.selectExpr(
            "stratum", f"posexplode(array({binned_values})) AS (axis, value)"
        )
        .groupBy(*keys, "value")
        .agg(*measures(n="count(*)"))
        .selectExpr(
            "*", *fields(below=f"sum(n) {over(keys, ['value'])} / sum(n) {over(keys)}")
        )
        .groupBy(*keys)
        .agg(
            *measures(
                mean="sum(n * value) / sum(n)",
                square="sum(n * value * value) / sum(n)",
                **quartiles,
            )
        )
    )
    robust_start = f"0, q2, pow((q3 - q1) / {_NORMAL_IQR}, 2)"
    stacked_starts = f"stack(2, {robust_start}, 1, mean, square - mean * mean) AS (start, centre, variance)"
    centre_exprs = {f"m{i}": f"max(if(axis = {i}, centre, NULL))" for i in range(width)}
    covariance_exprs = {
        f"c{i}_{j}": f"max(if(axis = {i}, variance, NULL))" if i == j else "0D"
        for i, j in _lower_triangle_indices(width)
    }
    return (
        axis_stats_df.selectExpr(*keys, stacked_starts)
        .groupBy("stratum", "start")
        .agg(*measures(previous="double('inf')", **centre_exprs, **covariance_exprs))
    )


def _sum_moments(distances_df: DataFrame, width: int, *by: str) -> DataFrame:
    sums = {
        name: f"sum({term})" for name, term in _build_moment_expressions(width).items()
    }
    return distances_df.groupBy("stratum", "start", *by).agg(
        *measures(previous="max(log_det)", **sums)
    )


def _run_concentration_step(
    points: DataFrame, estimates: CovarianceEstimates, support: float
) -> DataFrame:
    """Refit each estimate on its nearest points, giving the boundary bin a fractional weight."""
    keys = ["stratum", "start"]
    width = estimates.width
    distance_bin = F.floor(
        _DISTANCE_BINS_PER_LOG_UNIT * log(col("squared_distance") + 0.01)
    )
    bins_df = _sum_moments(
        estimates.with_distance(points).withColumn("ring", distance_bin), width, "ring"
    )
    remaining_support = f"ceil({literal(support)} * sum(n) {over(keys)}) - (sum(n) {over(keys, ['ring'])} - n)"
    weighted_df = bins_df.selectExpr(
        "*", *fields(share=f"greatest(0D, least(1D, ({remaining_support}) / n))")
    )
    sums = {name: f"sum(share * {name})" for name in _build_moment_expressions(width)}
    moments_df = weighted_df.groupBy(*keys).agg(
        *measures(previous="max(previous)", **sums)
    )
    return _compute_covariance(moments_df, width, support)


def _compute_covariance(
    moments_df: DataFrame, width: int, coverage: float
) -> DataFrame:
    """Compute means and covariances, with a consistency correction for trimming a normal sample."""
    correction = literal(
        coverage / chi_square_cdf(chi_square_quantile(coverage, width), width + 2)
    )
    mean_exprs = {f"m{i}": f"s{i} / n" for i in range(width)}
    covariance_exprs = {
        f"c{i}_{j}": f"{correction} * (s{i}_{j} - s{i} * s{j} / n) / n"
        for i, j in _lower_triangle_indices(width)
    }
    return moments_df.selectExpr(
        "stratum", "start", "previous", *fields(**mean_exprs, **covariance_exprs)
    )


def _factorize_and_store(
    covariances: DataFrame, floors: Sequence[float]
) -> tuple[CovarianceEstimates, float]:
    """Materialize the Cholesky factors and return them with the largest log-determinant change."""
    width, cholesky_exprs = len(floors), {}
    for i, j in _lower_triangle_indices(width):
        residual = f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        diagonal = f"sqrt(greatest({residual}, 0D) + {literal(floors[i] ** 2)})"
        cholesky_exprs[f"l{i}_{j}"] = diagonal if i == j else f"({residual}) / l{j}_{j}"
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(width))
    mean_columns = (f"m{i}" for i in range(width))
    estimates_df, metrics = materialize_with_metrics(
        covariances.selectExpr(
            "stratum",
            "start",
            "previous",
            *mean_columns,
            *fields(**cholesky_exprs, log_det=log_det),
        ),
        estimates="count(*)",
        change="coalesce(max(abs(previous - log_det)), 0D)",
    )
    return (
        CovarianceEstimates(estimates_df.drop("previous"), metrics["estimates"], width),
        metrics["change"],
    )
