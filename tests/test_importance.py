"""Test the random forest on known signals, against exact trees, and on held-out sellers."""

import numpy as np
import pytest

from stallwatch.models.importance import (
    FOREST_FEATURES,
    HealthForest,
    select_top_drivers,
)
from stallwatch.models.queries import driver_importance, forest_health_predictions
from stallwatch.operators.forest import ForestSettings
from tests.stages import watch_stages

SMALL_FOREST_SETTINGS = ForestSettings(trees=12)


def make_known_importance_data(spark, num_rows):
    """Generate data where health depends strongly on reviews and weakly on momentum.

    One feature is constant and another contains nulls.
    """
    feature_exprs = {
        name: f"abs(hash(id, '{name}')) / 2147483648" for name in FOREST_FEATURES
    }
    feature_exprs |= {
        "delivered_rate": "1D",
        "on_time_rate": "if(id % 3 = 0, NULL, id % 5)",
    }
    return spark.range(num_rows).selectExpr(
        "string(id) AS seller_id",
        "DATE '2020-01-01' AS order_month",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
        "70 * avg_review_score + 30 * gmv_momentum AS health_score",
    )


def test_informative_features_rank_first_regardless_of_partitioning(spark):
    rows = (
        HealthForest(make_known_importance_data(spark, 2000), SMALL_FOREST_SETTINGS)
        .importance()
        .collect()
    )
    importances = {row.feature: row.importance for row in rows}
    assert [row.feature for row in rows[:2]] == ["avg_review_score", "gmv_momentum"]
    assert [row.importance_rank for row in rows] == list(range(1, 11))
    assert (sum(importances.values()), importances["delivered_rate"]) == pytest.approx(
        (1, 0)
    )

    rerun_rows = (
        HealthForest(
            make_known_importance_data(spark, 2000).repartition(5),
            SMALL_FOREST_SETTINGS,
        )
        .importance()
        .collect()
    )
    assert {row.feature: row.importance for row in rerun_rows} == pytest.approx(
        importances
    )


def test_importance_is_zero_with_too_few_rows_to_split(spark):
    rows = (
        HealthForest(make_known_importance_data(spark, 10), SMALL_FOREST_SETTINGS)
        .importance()
        .collect()
    )
    assert [row[:2] for row in rows] == [(name, 0) for name in sorted(FOREST_FEATURES)]


def test_default_forest_generalizes_to_held_out_sellers(scored):
    train_df = scored.where("seller_id < 'c'")
    forest = HealthForest(train_df)

    for eval_df in (train_df, scored.where("seller_id >= 'c'")):
        predictions = forest.predict(eval_df).toPandas()
        assert len(predictions) == eval_df.count()
        assert (predictions["residual"] ** 2).mean() <= predictions[
            "health_score"
        ].var() / 4

    importances = {row.feature: row.importance for row in forest.importance().collect()}
    assert importances["log_gmv"] + importances["order_count"] < 0.1
    top_importances = [
        row.importance for row in select_top_drivers(forest.importance()).collect()
    ]
    assert top_importances == sorted(importances.values(), reverse=True)[:8]


def exact_tree_gains(x, y, weights, min_leaf=20):
    """Return each feature's squared-error reduction in a tree with exact splits and no depth limit."""
    gains = np.zeros(x.shape[1])
    pending_nodes = [np.flatnonzero(weights)]
    while pending_nodes:
        indices = pending_nodes.pop()
        if len(indices) < 2 * min_leaf:
            continue
        sorted_idx = indices[np.argsort(x[indices], axis=0)]
        cum_weight = weights[sorted_idx].cumsum(axis=0)
        cum_y = (weights * y)[sorted_idx].cumsum(axis=0)
        left = cum_y[:-1] ** 2 / cum_weight[:-1]
        right = (cum_y[-1] - cum_y[:-1]) ** 2 / (cum_weight[-1] - cum_weight[:-1])
        gain = left + right - cum_y[-1] ** 2 / cum_weight[-1]
        gain[np.diff(np.take_along_axis(x, sorted_idx, axis=0), axis=0) < 1e-9] = 0
        gain[: min_leaf - 1] = gain[1 - min_leaf :] = 0
        split_idx, feature = np.unravel_index(gain.argmax(), gain.shape)
        if gain[split_idx, feature] > 0:
            gains[feature] += gain[split_idx, feature]
            pending_nodes += np.split(sorted_idx[:, feature], [split_idx + 1])
    return gains


def test_importance_approximates_exact_full_depth_trees(spark, model_dir, scored):
    scored_pdf = scored.orderBy("seller_id", "order_month").toPandas()
    features = scored_pdf[list(FOREST_FEATURES)]
    x = features.fillna(features.median()).to_numpy()
    y = scored_pdf["health_score"].to_numpy()
    bootstrap_weights = np.random.default_rng(0).poisson(size=(300, len(y)))
    gains = np.array([exact_tree_gains(x, y, weights) for weights in bootstrap_weights])
    expected = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)

    actual = {
        row.feature: row.importance
        for row in driver_importance(spark, model_dir).collect()
    }
    assert [actual[name] for name in FOREST_FEATURES] == pytest.approx(
        expected, abs=0.04
    )


def test_predictions_stay_within_observed_score_range(spark, data_dir):
    predictions = forest_health_predictions(spark, data_dir).toPandas()
    scores = predictions["health_score"]
    assert predictions["predicted_score"].between(scores.min(), scores.max()).all()
    assert (predictions["residual"] == scores - predictions["predicted_score"]).all()


def test_training_rows_are_shuffled_once_for_all_tree_batches(spark):
    with watch_stages(spark) as stages:
        HealthForest(
            make_known_importance_data(spark, 997),
            ForestSettings(trees=81, max_depth=1),
        )
    assert [stage.rows_shuffled for stage in stages].count(997) == 1
