"""Test fixed-effects regressions against closed-form OLS on a dense design matrix."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.models import queries
from stallwatch.models.effects import select_headline_effects, with_interpretations
from stallwatch.models.regressions import (
    FIXED_EFFECTS,
    FORMULAS,
    HEALTH_MODEL,
    REPEAT_MODEL,
    REVIEW_MODEL,
    build_regression_sample,
)
from stallwatch.operators.least_squares import (
    FixedEffectsRegression,
    Formula,
    two_sided_p_value,
)


def fit_dense_reference(sample, formula, factors):
    design = sample[list(formula.terms)].assign(intercept=1.0)
    for prefix, column in factors.items():
        design = design.join(
            pd.get_dummies(sample[column], prefix, "=", drop_first=True)
        )
    x = design.to_numpy(float)
    y = sample[formula.response].to_numpy(float)
    x_pinv = np.linalg.pinv(x, rcond=1e-12)
    residual = y - x @ x_pinv @ y
    leverage = np.einsum("ij,ji->i", x, x_pinv)
    loo_residual = residual / np.where(leverage > 1 - 1e-9, np.inf, 1 - leverage)
    return SimpleNamespace(
        coefficients=dict(zip(design, x_pinv @ y, strict=True)),
        errors=dict(zip(design, np.sqrt(x_pinv**2 @ loo_residual**2), strict=True)),
        residual=residual,
        leverage=leverage,
        r_squared=1 - residual.var() / y.var(),
    )


@pytest.fixture(scope="module")
def sample(scored):
    return build_regression_sample(scored).orderBy("seller_id", "month").toPandas()


@pytest.fixture(scope="module")
def dense(sample):
    return {
        name: fit_dense_reference(sample, formula, FIXED_EFFECTS)
        for name, formula in FORMULAS.items()
    }


def test_simple_regression_matches_hand_computed_values(spark):
    df = create_local_dataframe(
        spark,
        [("all", x, y) for x, y in enumerate([5, 5, 4, 4, 2, 3])],
        "g string, x int, y int",
    )
    regression = FixedEffectsRegression(df, {"line": Formula("y", ("x",))}, {"g": "g"})
    fit = regression.fits["line"]
    std_error = regression.robust_errors()["line", "x"]
    slope = fit.coefficients["x"]
    assert (
        slope,
        std_error,
        two_sided_p_value(slope, std_error),
        fit.r_squared,
    ) == pytest.approx((-0.542857, 0.213081, 0.010845, 0.754704), abs=1e-6)


@pytest.mark.parametrize("size", [5, 200])
def test_handles_collinear_terms_and_singleton_groups(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(rng.normal(size=(size, 3)), columns=["a", "b", "y"])
    pdf = pdf.assign(
        id=pdf.index,
        twin=2 * pdf["a"] - pdf["b"],
        constant=math.log(4),
        zero=0.0,
        group=rng.choice(list("pqr"), size),
        month=["lonely", *rng.choice(["jan", "feb"], size - 1).tolist()],
    )
    formula = Formula("y", ("a", "b", "twin", "constant", "zero"))
    factors = {"group": "group", "month": "month"}
    expected = fit_dense_reference(pdf, formula, factors)

    regression = FixedEffectsRegression(
        spark.createDataFrame(pdf), {"m": formula}, factors
    )

    assert regression.fits["m"].coefficients == pytest.approx(
        expected.coefficients, abs=1e-9
    )
    std_errors = {
        term: error for (_, term), error in regression.robust_errors().items()
    }
    assert std_errors == pytest.approx(
        {t: expected.errors[t] for t in formula.terms}, abs=1e-9
    )
    assert std_errors["zero"] == 0
    diagnostics = regression.diagnostics("id").orderBy("id").toPandas()
    assert diagnostics["leverage"].to_numpy() == pytest.approx(
        expected.leverage, abs=1e-9
    )
    assert diagnostics["residual"][0] == 0


def test_constant_response_has_no_r_squared_or_p_value(spark):
    df = spark.range(9).selectExpr("'all' AS g", "id AS x", "0.1D AS y")
    regression = FixedEffectsRegression(df, {"m": Formula("y", ("x",))}, {"g": "g"})
    assert regression.fits["m"].r_squared is None
    assert two_sided_p_value(0.0, regression.robust_errors()["m", "x"]) is None


def test_coefficients_match_dense_reference(spark, model_dir, dense):
    actual = {
        (m, t): c
        for m, t, c in queries.regression_coefficients(spark, model_dir).collect()
    }
    expected = {
        (m, t): c for m, fit in dense.items() for t, c in fit.coefficients.items()
    }
    assert actual == pytest.approx(expected, rel=1e-8)


def test_residuals_and_leverage_match_dense_reference(spark, model_dir, dense):
    diagnostics = (
        queries.regression_residuals(spark, model_dir)
        .orderBy("seller_id", "month")
        .toPandas()
    )
    for model, fit in dense.items():
        model_rows = diagnostics[diagnostics["model"] == model]
        assert model_rows["residual"].to_numpy() == pytest.approx(
            fit.residual, abs=1e-9
        )
        assert model_rows["leverage"].to_numpy() == pytest.approx(
            fit.leverage, abs=1e-11
        )


def test_robust_standard_errors_and_headline_effects(spark, model_dir, sample, dense):
    regressions_df = queries.driver_regressions(spark, model_dir)
    rows = regressions_df.collect()
    assert len(rows) == 13
    for row in rows:
        fit = dense[row.model]
        z = fit.coefficients[row.term] / fit.errors[row.term]
        assert (row.std_error, row.p_value, row.n_obs, row.r_squared) == pytest.approx(
            (
                fit.errors[row.term],
                math.erfc(abs(z) / 2**0.5),
                len(sample),
                fit.r_squared,
            )
        )
    assert sorted(
        row[:2] for row in select_headline_effects(regressions_df).collect()
    ) == [
        (REVIEW_MODEL, "avg_late_days"),
        (HEALTH_MODEL, "avg_late_days"),
        (HEALTH_MODEL, "avg_review_score"),
        (HEALTH_MODEL, "gmv_momentum"),
    ]


def test_gains_equal_late_days_times_negated_coefficient(
    spark, model_dir, dense, segments
):
    rows = queries.late_day_impact(spark, model_dir).collect()
    assert len(rows) == segments.where("avg_late_days > 0").count()
    slopes = [
        dense[model].coefficients["avg_late_days"]
        for model in (REVIEW_MODEL, HEALTH_MODEL)
    ]
    for row in rows:
        expected = [-slope * row.avg_late_days for slope in slopes]
        assert [row.review_gain, row.health_gain] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("model", "term", "coefficient", "effect", "phrase"),
    [
        (REVIEW_MODEL, "avg_late_days", -0.0904, -0.09, "-0.090 review points"),
        (REPEAT_MODEL, "avg_review_score", 0.01204, 1.2, "1.20 percentage points"),
        (REPEAT_MODEL, "avg_late_days", -1e-7, 0, " 0.00 percentage points"),
        (HEALTH_MODEL, "avg_late_days", -1.716, -1.72, "-1.72 health points"),
        (HEALTH_MODEL, "gmv_momentum", 9.0, None, "control"),
    ],
)
def test_formats_effects_and_interpretations(
    spark, model, term, coefficient, effect, phrase
):
    schema = "model string, term string, coefficient double"
    row = with_interpretations(
        create_local_dataframe(spark, [(model, term, coefficient)], schema)
    ).first()
    assert row.effect == effect
    assert phrase in row.interpretation
