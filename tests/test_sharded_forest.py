"""Test shuffle volume and model quality of the sharded random forest used for large tables."""

import pytest

from stallwatch.cluster.workspace import materialize
from stallwatch.models.importance import HealthForest, select_top_drivers
from stallwatch.operators import forest, sharded_forest
from stallwatch.operators.forest import ForestSettings, fit_forest
from tests.stages import watch_stages
from tests.test_importance import SMALL_FOREST_SETTINGS, make_known_importance_data

FEATURES = ["strong", "weak", "noise"]
SETTINGS = ForestSettings(trees=3)


def steps(spark, num_rows):
    """Build data whose label steps up by 10 at the midpoint of ``strong`` and by 1 at that of ``weak``."""
    return materialize(
        spark.range(num_rows).selectExpr(
            "id",
            "double(id % 8) AS strong",
            "double(id DIV 8 % 4) AS weak",
            "hash(id) / 2147483648 AS noise",
            "10D * int(strong > 3) + int(weak > 1) AS label",
        )
    )


def test_fit_and_predict_shuffle_large_table_once(spark):
    df = steps(spark, 120_000).selectExpr("*", "label + noise AS target")
    with watch_stages(spark) as stages:
        predictions = fit_forest(df, ["id"], FEATURES, "target", SETTINGS).predict(df)
        actual = predictions.selectExpr(
            "count(prediction)", "max(abs(prediction - target))"
        ).first()
    assert tuple(actual) == pytest.approx((120_000, 0), abs=0.05)
    assert sum(stage.rows_shuffled for stage in stages) < 120_000 + 200


def test_sharded_forest_top_drivers_match_mllib(spark, monkeypatch):
    def get_top_importances(df):
        drivers = select_top_drivers(
            HealthForest(df, SMALL_FOREST_SETTINGS).importance(), count=2
        )
        return {row.feature: row.importance for row in drivers.collect()}

    expected = get_top_importances(make_known_importance_data(spark, 2000))
    monkeypatch.setattr(forest, "_ROWS_PER_PARTITION", 1000)
    monkeypatch.delattr(forest, "_GroveRegressor")
    assert get_top_importances(
        make_known_importance_data(spark, 2000)
    ) == pytest.approx(expected, abs=0.02)


def test_importance_equals_variance_share_regardless_of_partitioning(spark):
    df = steps(spark, 6400)
    first, second = (
        forest.fit_sharded_forest(
            train_df, ["id"], FEATURES, "label", SETTINGS
        ).importances()
        for train_df in (df, df.repartition(5))
    )
    assert (
        list(first) == list(second) == pytest.approx([100 / 101, 1 / 101, 0], abs=1e-3)
    )
    assert first[2] == 0


def test_no_split_when_too_few_rows_for_two_leaves(spark):
    model = forest.fit_sharded_forest(
        steps(spark, 16), ["id"], FEATURES, "label", SETTINGS
    )
    assert not model.importances().any()


def test_one_level_of_300_trees_reads_each_shard_only_six_times(spark, monkeypatch):
    monkeypatch.setattr(sharded_forest, "_ROWS_PER_SHARD", 1000)
    df = steps(spark, 4000)
    stump_settings = ForestSettings(max_depth=1)
    with watch_stages(spark) as stages:
        forest.fit_sharded_forest(df, ["id"], FEATURES, "label", stump_settings)
    [histogram_stage] = [
        stage for stage in stages if stage.rows_shuffled == 4 * stump_settings.trees
    ]
    assert histogram_stage.rows_read == 4 * 6


def test_trees_do_not_depend_on_task_grouping(spark, monkeypatch):
    df = steps(spark, 2000).selectExpr("*", "label + noise AS target")
    settings = ForestSettings(trees=3, max_depth=3)
    multi_task_model = forest.fit_sharded_forest(
        df, ["id"], FEATURES, "target", settings
    )
    monkeypatch.setattr(sharded_forest, "_TASKS_PER_CORE", 0)
    single_task_model = forest.fit_sharded_forest(
        df, ["id"], FEATURES, "target", settings
    )
    assert (multi_task_model.means == single_task_model.means).all()
    assert (multi_task_model.gains == single_task_model.gains).all()
