"""Median imputation and z-score standardisation for many columns in one pass.

MLlib's ``Imputer`` uses an approximate median and its ``StandardScaler`` divides by n - 1. Scores
here need the exact median and the population standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from stallwatch.functions import finite_or_null, literal, measures
from stallwatch.operators.quantiles import (
    cumulative_medians,
    median_bounds_sql,
    exact_medians_within_bounds,
)

# A standard deviation this small relative to the mean is floating-point noise on a constant column.
_NOISE_TOLERANCE = 1e-13

_MOMENT_AGGREGATES = {
    "rows": "count(*)",
    "present": "count(value)",
    "mean": "coalesce(avg(value), 0D)",
    "variance": "coalesce(var_pop(value), 0D)",
}


@dataclass(frozen=True)
class ColumnScaler:
    """Standardisation parameters for one column. If ``fill`` is None, nothing is imputed."""

    row_count: int
    missing_count: int
    fill: float | None
    mean: float
    deviation: float

    def filled(self, column: str) -> str:
        """Return SQL for the column with missing values imputed."""
        return f"coalesce({finite_or_null(column)}, {literal(self.fill)})"

    def z_score(self, column: str, flip: bool = False) -> str:
        """Return SQL for the z-score, negated if ``flip`` is set. A constant column scores 0."""
        value = self.filled(column)
        mean = literal(self.mean)
        if not self.deviation:
            return f"if({value} IS NULL, NULL, 0D)"
        centered = f"{mean} - {value}" if flip else f"{value} - {mean}"
        return f"({centered}) / {literal(self.deviation)}"


_EMPTY_SCALER = ColumnScaler(
    row_count=0, missing_count=0, fill=None, mean=0.0, deviation=0.0
)


def fit_scalers(
    df: DataFrame,
    columns: Sequence[str],
    *,
    impute: bool = True,
    every_fill: bool = False,
) -> dict[str, ColumnScaler]:
    """Fit a scaler for each column over all of ``df``, which should be materialized.

    Args:
        impute: Replace missing values with the column's median, or 0 if all are missing, before
            computing the mean and standard deviation. Otherwise they are ignored and stay missing.
        every_fill: Compute the median even for columns with no missing values.
    """
    long_df = _unpivot(df, columns)
    bounds_agg = {"bracket": median_bounds_sql("value")} if impute else {}
    summaries = (
        long_df.groupBy("column")
        .agg(*measures(**_MOMENT_AGGREGATES, **bounds_agg))
        .collect()
    )
    median_bounds = {
        row.column: row.bracket
        for row in summaries
        if impute and row.present and (every_fill or row.present < row.rows)
    }
    fill_values = exact_medians_within_bounds(long_df, "column", "value", median_bounds)
    if impute:
        fill_values |= {row.column: 0.0 for row in summaries if not row.present}
    scalers = {
        row.column: _build_scaler(row, fill_values.get(row.column)) for row in summaries
    }
    return {name: scalers.get(i, _EMPTY_SCALER) for i, name in enumerate(columns)}


def fit_cumulative_scalers(
    df: DataFrame, columns: Sequence[str], period_col: str, period_count: int
) -> dict[str, list[ColumnScaler]]:
    """Fit a median-imputing scaler for each column and period over an expanding window.

    Each window covers that period and all earlier ones. ``period_col`` holds the zero-based period
    index.
    """
    long_df = _unpivot(df, columns, period_col)
    summaries = (
        long_df.groupBy("column", period_col)
        .agg(*measures(**_MOMENT_AGGREGATES))
        .collect()
    )
    fill_values = {}
    if incomplete_cols := {row.column for row in summaries if row.present < row.rows}:
        incomplete_df = long_df.filter(long_df["column"].isin(incomplete_cols))
        medians = cumulative_medians(
            incomplete_df, "column", period_col, period_count, "value"
        )
        fill_values = {
            (i, period): 0.0 for i in incomplete_cols for period in range(period_count)
        }
        fill_values |= {
            (row.column, row.through): row.median for row in medians.collect()
        }

    moments_by_key = {row[:2]: _Moments(*row[2:]) for row in summaries}
    scalers = {}
    for i, name in enumerate(columns):
        period_moments = (
            moments_by_key.get((i, period), _Moments())
            for period in range(period_count)
        )
        cumulative = enumerate(accumulate(period_moments, _Moments.merge))
        scalers[name] = [
            _build_scaler(moments, fill_values.get((i, period)))
            for period, moments in cumulative
        ]
    return scalers


class _Moments(NamedTuple):
    """The results of ``_MOMENT_AGGREGATES`` for a set of rows."""

    rows: int = 0
    present: int = 0
    mean: float = 0.0
    variance: float = 0.0

    def merge(self, other: _Moments) -> _Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        present = self.present + other.present
        weight = other.present / max(1, present)
        delta = other.mean - self.mean
        variance = (1 - weight) * (
            self.variance + weight * delta * delta
        ) + weight * other.variance
        return _Moments(
            self.rows + other.rows, present, self.mean + weight * delta, variance
        )


def _unpivot(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per cell, with its ``column`` index and ``value`` (null if non-finite)."""
    values_sql = ", ".join(map(finite_or_null, columns))
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (column, value)"
    )


def _build_scaler(summary: Row | _Moments, fill_value: float | None) -> ColumnScaler:
    """Build a scaler, deriving the imputed column's moments from those of the non-missing values."""
    missing_count = summary.rows - summary.present
    mean, variance = summary.mean, summary.variance
    if missing_count and fill_value is not None:
        weight = missing_count / summary.rows
        delta = fill_value - mean
        mean += weight * delta
        variance = (1 - weight) * (variance + weight * delta * delta)
    stddev = math.sqrt(variance)
    has_variance = stddev > _NOISE_TOLERANCE * abs(mean)
    return ColumnScaler(
        summary.rows, missing_count, fill_value, mean, stddev if has_variance else 0.0
    )
