"""Test distributed ranks and row numbers against single-process pandas results."""

import numpy as np
import pandas as pd
import pytest

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.operators.mode import aggregate_with_mode
from stallwatch.operators.ordering import with_row_number
from stallwatch.operators.ranking import (
    percentile_score_sql,
    with_approximate_percentiles,
    with_rank_sums,
)

COLUMNS = ("smooth", "heavy_tie", "few_values", "crowded")


@pytest.fixture(scope="module")
def values():
    rng, size = np.random.default_rng(3), 12_000
    return pd.DataFrame(
        {
            "id": np.arange(size),
            "smooth": rng.normal(size=size),
            "heavy_tie": np.where(rng.random(size) < 0.9, 0.0, rng.normal(size=size)),
            "few_values": rng.integers(0, 150, size).astype(float),
            "crowded": np.where(
                rng.random(size) < 0.5, 1 + rng.random(size) * 1e-6, 1e4
            ),
        }
    ).round(9)


@pytest.fixture(scope="module")
def rows(spark, values):
    return materialize(spark.createDataFrame(values).repartition(5))


def compute_exact_scores(df, columns):
    ranked_df = with_rank_sums(df, ["id"], {f"rank_{name}": name for name in columns})
    score_exprs = (
        f"{percentile_score_sql(f'rank_{name}', 'pool_size')} AS {name}"
        for name in columns
    )
    return ranked_df.orderBy("id").selectExpr(*score_exprs).toPandas()


@pytest.mark.parametrize(
    ("partitions", "slice_rows"), [("1", 10**6), ("50", 200), ("4000", 3)]
)
def test_scores_match_average_ranks_regardless_of_partitioning(
    rows, values, configure, monkeypatch, partitions, slice_rows
):
    monkeypatch.setattr("stallwatch.operators.ranking._ROWS_PER_SLICE", slice_rows)
    configure({"spark.sql.shuffle.partitions": partitions})
    expected = values[list(COLUMNS)].rank(pct=True) * 100
    pd.testing.assert_frame_equal(
        compute_exact_scores(rows, COLUMNS), expected, rtol=1e-13
    )


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([10, 20, 20, 30], [25, 62.5, 62.5, 100]),
        ([5, 5], [50, 50]),
        ([1], [50]),
        ([], []),
    ],
)
def test_scores_match_hand_computed_values(spark, given, expected):
    df = create_local_dataframe(spark, enumerate(given), "id int, value double")
    assert compute_exact_scores(df, ["value"])["value"].tolist() == expected


@pytest.mark.parametrize("max_error", [0.5, 4])
def test_approximate_scores_are_within_max_error_and_monotonic(rows, values, max_error):
    scored_df = with_approximate_percentiles(
        rows, {f"{c}_score": c for c in COLUMNS}, max_error
    )
    actual = scored_df.orderBy("id").toPandas()
    for column in COLUMNS:
        score = actual[f"{column}_score"]
        assert (score - values[column].rank(pct=True) * 100).abs().max() <= max_error
        by_value = score.groupby(values[column])
        assert (by_value.nunique() == 1).all()
        assert by_value.first().is_monotonic_increasing


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_row_numbers_for_skewed_and_regular_keys(spark, configure, broadcast_limit):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    team_expr = "CASE id % 4 WHEN 0 THEN id % 100 WHEN 1 THEN NULL ELSE -1 END AS team"
    df = spark.range(600).selectExpr("id", team_expr, "id * 37 % 3 AS at")
    actual = with_row_number(df, "place", ["team"], ["at", "id"]).toPandas()
    assert sorted(actual["id"]) == list(range(600))
    expected = actual.sort_values(["at", "id"]).groupby("team").cumcount() + 1
    pd.testing.assert_series_equal(
        actual["place"], expected.sort_index(), check_names=False
    )


def test_mode_breaks_ties_by_lowest_label_and_ignores_nulls(spark):
    labels_by_key = {
        1: [*"baba", None, None, None],
        2: [None],
        3: ["toys", "Zoo"],
        4: [*"abb"],
    }
    records = [
        (key, label) for key, labels in labels_by_key.items() for label in labels
    ]
    df = create_local_dataframe(spark, records, "k int, label string")
    actual = aggregate_with_mode(
        df, ["k"], {"n": "count(*)"}, "label", "none"
    ).collect()
    assert sorted(actual) == [(1, 7, "a"), (2, 1, "none"), (3, 2, "Zoo"), (4, 3, "b")]
