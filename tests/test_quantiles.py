"""Test quantiles and scalers against NumPy, expanding weights into repeated values."""

import numpy as np
import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.operators import quantiles
from stallwatch.operators.profiling import pairwise_correlations
from stallwatch.operators.quantiles import approximate_quantiles, describe_groups
from stallwatch.operators.scaling import fit_scalers

QUANTILE_PROBABILITIES = {
    "p00": 0.0,
    "p01": 0.01,
    "p25": 0.25,
    "p50": 0.5,
    "p99": 0.99,
    "p100": 1.0,
}
NON_FINITE_VALUES = [None, float("nan"), float("inf")]


@pytest.fixture(scope="module")
def groups():
    """Return values and weights for continuous, heavily tied, large-offset and very small groups."""
    rng = np.random.default_rng(1)
    values_by_group = {
        "smooth": rng.normal(size=6000),
        "tied": np.where(rng.random(3000) < 0.45, 0.0, rng.lognormal(size=3000)),
        "far": 1e9 + rng.normal(size=500),
        "constant": np.full(40, 0.1),
        "pair": np.array([-1.0, 5.0]),
        "single": np.array([7.0]),
    }
    return {
        name: (values, rng.choice([1, 1, 2, 3, 200], size=len(values)))
        for name, values in values_by_group.items()
    }


@pytest.fixture(scope="module")
def weighted(spark, groups):
    rows = [
        (name, *row)
        for name, columns in groups.items()
        for row in zip(*columns, strict=True)
    ]
    rows += [
        (name, value, 2)
        for name in ("smooth", "nothing")
        for value in NON_FINITE_VALUES
    ]
    return create_local_dataframe(
        spark, rows, "name string, value double, weight bigint"
    ).repartition(5)


def test_exact_summary_matches_numpy(weighted, groups):
    summary_df = describe_groups(
        weighted, ["name"], "value", QUANTILE_PROBABILITIES, "weight"
    )
    actual = {row.name: row for row in summary_df.collect()}
    for name, (values, weights) in groups.items():
        expanded, row = np.repeat(values, weights), actual[name]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(expanded),
            values.min(),
            values.max(),
        )
        assert row.mean_value == pytest.approx(expanded.mean(), rel=1e-12)
        assert row.scatter == pytest.approx(expanded.var() * len(expanded), rel=1e-4)
        for column, probability in QUANTILE_PROBABILITIES.items():
            assert row[column] == pytest.approx(
                np.quantile(expanded, probability), rel=1e-12
            )
    assert (actual["nothing"].value_count, actual["nothing"].p50) == (0, None)


def test_approximate_quantiles_stay_within_rank_error(weighted, groups):
    rows = approximate_quantiles(
        weighted, ["name"], "value", QUANTILE_PROBABILITIES, "weight"
    ).collect()
    assert {row.name for row in rows} == set(groups)
    for row in rows:
        expanded = np.repeat(*groups[row.name])
        assert row.value_count == len(expanded)
        for column, probability in QUANTILE_PROBABILITIES.items():
            assert (expanded < row[column]).mean() <= probability + 0.005
            assert (expanded <= row[column]).mean() >= probability - 0.005


@pytest.mark.parametrize("collect_limit", [0, quantiles.MAX_COLLECTED_TALLIES])
def test_imputes_exact_median_for_small_and_large_tables(
    spark, monkeypatch, collect_limit
):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_TALLIES", collect_limit)
    values = np.random.default_rng(2).lognormal(size=(20_000, 3))
    values[:100, 0] = values[:101, 1] = values[2:, 2] = np.nan
    df = create_local_dataframe(
        spark, values, "even double, odd double, sparse double"
    ).repartition(7)

    for scaler, column in zip(
        fit_scalers(df, df.columns).values(), values.T, strict=True
    ):
        imputed = np.nan_to_num(column, nan=np.nanmedian(column))
        assert scaler.fill == np.nanmedian(column)
        assert (scaler.mean, scaler.deviation) == pytest.approx(
            (imputed.mean(), imputed.std())
        )


@pytest.mark.parametrize(
    ("impute", "gappy", "empty"),
    [
        (True, [-(2**0.5), 2**0.5, 0, 0], [0] * 4),
        (False, [-1, 1, None, None], [None] * 4),
    ],
)
def test_z_scores_match_hand_computed_values(spark, impute, gappy, empty):
    df = create_local_dataframe(
        spark,
        [
            (1.0, 0.3, None),
            (3.0, 0.1 + 0.2, None),
            (None, 0.3, None),
            (float("inf"), 0.3, None),
        ],
        "gappy double, constant double, empty double",
    )
    scalers = fit_scalers(df, df.columns, impute=impute)
    actual = df.selectExpr(
        *(scaler.z_score(name) for name, scaler in scalers.items())
    ).collect()
    assert [list(column) for column in zip(*actual, strict=True)] == [
        pytest.approx(gappy),
        [0] * 4,
        empty,
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 8.0, None), (None, 3.0, 0.7)],
        "a double, b double, c double",
    )
    actual = {
        (a, b): stats
        for a, b, *stats in pairwise_correlations(df, df.columns).collect()
    }
    assert actual["a", "b"] == actual["b", "a"]
    assert actual["a", "b"] == pytest.approx(
        [3, np.corrcoef([1, 2, 4], [2, 1, 8])[0, 1]]
    )
    assert actual["a", "c"] == [2, None]
    assert actual["c", "c"] == [3, 1.0]
