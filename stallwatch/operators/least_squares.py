"""Least squares with fixed effects and heteroskedasticity-robust (HC3) standard errors.

MLlib offers only classical standard errors, which are wrong when small sellers are noisier than
large ones.

Rows with the same factor levels form a *cell* and share the same indicator values. One grouped
aggregation of means and covariances therefore gives sufficient statistics for any model over those
columns, without one-hot encoding each row. Only the cells are collected to the driver, so factors
must have bounded cardinality, as months and top-ten groups do. A second pass joins each row to its
cell to compute residuals, leverage and robust standard errors. All models share both passes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.functions import difference, dot, fields, literal, measures

MAX_CELLS = 50_000

# Singular values below this fraction of the largest are rounding error and indicate collinearity.
_RANK_CUTOFF = 1e-10
# The equivalent cutoff for sums of squares, which retain less precision.
_SCATTER_CUTOFF = 1e-13
# A row with leverage this close to 1 is fitted exactly by its own term. Its residual is 0, and its
# HC3 weight, 0/0, is treated as 0.
_LEVERAGE_CUTOFF = 1 - 1e-9


@dataclass(frozen=True)
class Formula:
    """A response and its numeric terms. The intercept and the fixed effects are implied."""

    response: str
    terms: tuple[str, ...]


@dataclass(frozen=True)
class FitResult:
    """A fitted model. If the solution is not unique, this is the minimum-norm one.

    Attributes:
        coefficients: Estimates keyed by term: the numeric terms, ``intercept``, and
            ``<factor>=<level>`` for every level except the first.
        r_squared: Centred and unadjusted; None if the response is constant.
        is_exact: Whether the residuals are zero up to rounding error.
        inverse_gram: The pseudo-inverse of X'X, in the order of ``coefficients``.
    """

    formula: Formula
    coefficients: dict[str, float]
    n_obs: int
    r_squared: float | None
    is_exact: bool
    inverse_gram: np.ndarray


class FixedEffectsRegression:
    """Fits several models on the same rows with the same fixed effects.

    Args:
        rows: Input with no nulls in the columns used. It is scanned again by ``diagnostics`` and
            ``robust_errors``, so it should be materialised.
        formulas: Model formulas, keyed by model name.
        factors: Maps each fixed effect's term-name prefix to its string column.

    Attributes:
        fits: Fitted models, keyed by model name; empty if there are no rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        formulas: Mapping[str, Formula],
        factors: Mapping[str, str],
    ) -> None:
        self._rows = rows
        self._factors = list(factors.values())
        self._terms = list(dict.fromkeys(t for f in formulas.values() for t in f.terms))
        columns = list(
            dict.fromkeys([*self._terms, *(f.response for f in formulas.values())])
        )
        self._cells = _CellStats.measure(rows, factors, columns)
        self.fits: dict[str, FitResult] = {
            name: self._cells.solve(formula)
            for name, formula in formulas.items()
            if self._cells.keys
        }

    def diagnostics(self, *passthrough_cols: str) -> DataFrame:
        """Return ``observed``, ``fitted``, ``residual`` and ``leverage`` for each model and row."""
        return self._measured_rows().selectExpr(
            "model",
            *passthrough_cols,
            "observed",
            "observed - residual AS fitted",
            "residual",
            "leverage",
        )

    def robust_errors(self) -> dict[tuple[str, str], float]:
        """Return HC3 standard errors for each model's numeric terms (MacKinnon and White, 1985).

        Each is the square root of the sum of squared leave-one-out changes in the coefficient.
        """
        loo_residual_sql = "if(residual = 0, 0D, residual / (1 - leverage))"
        variances = {
            t: f"sum(pow(_pull[{i}] * {loo_residual_sql}, 2))"
            for i, t in enumerate(self._terms)
        }
        return {
            (row.model, term): math.sqrt(row[term])
            for row in self._measured_rows()
            .groupBy("model")
            .agg(*measures(**variances))
            .collect()
            for term in self.fits[row.model].formula.terms
        }

    def _measured_rows(self) -> DataFrame:
        """Compute the residual, leverage and influence of each row under each model.

        Each row is expressed as its cell's mean plus an offset in the numeric terms. With B the
        inverse Gram matrix, ``_pull`` is B x, the row's influence on each coefficient, and the
        leverage is x' B x.
        """
        return self._rows.join(broadcast(self._cell_table()), self._factors).selectExpr(
            "*",
            *fields(
                observed=f"double(array({', '.join(self._cells.columns)})[_response])",
                _offset=difference(f"array({', '.join(self._terms)})", "_cell_terms"),
                _pull=f"zip_with(_cell_pull, _inverse, (own, b) -> own + {dot('b', '_offset')})",
                _hat=f"_cell_leverage + {dot('_cell_pull', '_offset')} + {dot('_pull', '_offset')}",
                _error=f"observed - _cell_fitted - {dot('_slopes', '_offset')}",
                leverage="least(greatest(_hat, 0D), 1D)",
                residual=f"if(_is_exact OR _hat >= {literal(_LEVERAGE_CUTOFF)}, 0D, _error)",
            ),
        )

    def _cell_table(self) -> DataFrame:
        """Evaluate each model at each cell's mean, giving at most ``MAX_CELLS`` rows per model."""
        cells, records = self._cells, []
        for name, fit in self.fits.items():
            design = cells.design(fit.formula.terms)
            coefficients = np.array(list(fit.coefficients.values()))
            # Maps this model's numeric terms onto those of all models, with 0 for unused terms.
            selector = np.array(
                [[t == fit_term for fit_term in fit.coefficients] for t in self._terms],
                float,
            )
            model_values = (
                name,
                cells.columns.index(fit.formula.response),
                fit.is_exact,
                (selector @ coefficients).tolist(),
                (selector @ fit.inverse_gram @ selector.T).tolist(),
            )
            term_means = cells.means[:, : len(self._terms)]
            for key, means, row in zip(cells.keys, term_means, design, strict=True):
                influence = fit.inverse_gram @ row
                fitted = row @ coefficients
                leverage = row @ influence
                records.append(
                    (*key, *model_values, means, selector @ influence, fitted, leverage)
                )
        return create_local_dataframe(
            self._rows.sparkSession,
            records,
            ", ".join(f"{factor} string" for factor in self._factors)
            + ", model string, _response int, _is_exact boolean, _slopes array<double>,"
            " _inverse array<array<double>>, _cell_terms array<double>, _cell_pull array<double>,"
            " _cell_fitted double, _cell_leverage double",
        )


def two_sided_p_value(estimate: float, std_error: float) -> float | None:
    """Return the two-sided z-test p-value: None if ``std_error`` is 0, and 0 on underflow."""
    if std_error == 0:
        return None
    p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
    return p_value if p_value >= 1e-300 else 0.0


@dataclass(frozen=True)
class _CellStats:
    """The size, indicator values and column means of each cell, plus the within-cell scatter.

    ``within`` is a square matrix whose Gram matrix is the scatter of the rows around their cell's
    means. Stacking it under the weighted cell means gives the same least-squares solution as the
    full table.
    """

    columns: list[str]
    keys: list[tuple[str, ...]]
    sizes: np.ndarray
    means: np.ndarray
    indicators: dict[str, np.ndarray]
    within: np.ndarray

    @classmethod
    def measure(
        cls, rows: DataFrame, factors: Mapping[str, str], columns: list[str]
    ) -> _CellStats:
        """Compute per-cell statistics in a single aggregation."""
        upper_idx = np.triu_indices(len(columns))
        covariances = (
            f"covar_pop({columns[i]}, {columns[j]})" for i, j in np.transpose(upper_idx)
        )
        cells = (
            rows.groupBy(*factors.values())
            .agg(
                *measures(
                    size="count(*)",
                    means=f"array({', '.join(f'avg({column})' for column in columns)})",
                    covariances=f"array({', '.join(covariances)})",
                )
            )
            .orderBy(*factors.values())
            .take(MAX_CELLS + 1)
        )
        if len(cells) > MAX_CELLS:
            raise ValueError(
                f"The fixed effects have more than {MAX_CELLS} level combinations."
            )

        indicators = {"intercept": np.ones(len(cells))}
        for prefix, factor in factors.items():
            levels = [cell[factor] for cell in cells]
            for level in sorted(set(levels))[1:]:
                indicators[f"{prefix}={level}"] = np.array(
                    [x == level for x in levels], float
                )
        scatter = np.zeros((len(columns), len(columns)))
        scatter[upper_idx] = scatter.T[upper_idx] = sum(
            c.size * np.array(c.covariances) for c in cells
        )
        return cls(
            columns,
            [tuple(cell[: len(factors)]) for cell in cells],
            np.array([cell.size for cell in cells]),
            np.array([cell.means for cell in cells]),
            indicators,
            _matrix_square_root(scatter),
        )

    def design(self, terms: Sequence[str]) -> np.ndarray:
        """Build the cell-level design matrix: means of ``terms``, then intercept and indicators."""
        term_means = self.means[:, [self.columns.index(term) for term in terms]]
        return np.column_stack([term_means, *self.indicators.values()])

    def solve(self, formula: Formula) -> FitResult:
        """Fit one model using the pseudo-inverse."""
        term_idx = [self.columns.index(term) for term in formula.terms]
        response_idx = self.columns.index(formula.response)
        weights = np.sqrt(self.sizes)
        padding = np.zeros((len(self.within), len(self.indicators)))
        between = weights[:, None] * self.design(formula.terms)
        x = np.block([[between], [self.within[:, term_idx], padding]])
        y = np.concatenate(
            [weights * self.means[:, response_idx], self.within[:, response_idx]]
        )

        x_pinv = np.linalg.pinv(x, rcond=_RANK_CUTOFF)
        x_pinv[~x.any(axis=0)] = 0
        coefficients = x_pinv @ y
        overall_mean = np.average(self.means[:, response_idx], weights=self.sizes)
        ss_residual = np.square(y - x @ coefficients).sum()
        ss_total = np.square(y - overall_mean * x[:, len(term_idx)]).sum()
        tolerance = _RANK_CUTOFF**2 * (y @ y)
        return FitResult(
            formula,
            dict(
                zip(
                    [*formula.terms, *self.indicators],
                    coefficients.tolist(),
                    strict=True,
                )
            ),
            n_obs=int(self.sizes.sum()),
            r_squared=(
                float(1 - ss_residual / ss_total) if ss_total > tolerance else None
            ),
            is_exact=bool(ss_residual <= tolerance),
            inverse_gram=x_pinv @ x_pinv.T,
        )


def _matrix_square_root(scatter: np.ndarray) -> np.ndarray:
    """Return a matrix R with R'R = ``scatter``, keeping collinear columns exactly collinear."""
    scale = np.sqrt(np.abs(np.diag(scatter)))
    divisor = np.where(scale > 0, scale, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(divisor, divisor))
    eigenvalues[eigenvalues < _SCATTER_CUTOFF * eigenvalues.max()] = 0
    return np.sqrt(eigenvalues)[:, None] * eigenvectors.T * scale
