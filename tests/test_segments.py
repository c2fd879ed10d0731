"""Test k-means against synthetic clusters and MLlib, and the segment labels given to clusters."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.models import queries
from stallwatch.models.segments import (
    PROFILE_SCORES,
    STANDARDIZED_FEATURES,
    choose_cluster_count,
    profile_clusters,
    with_cluster_features,
)
from stallwatch.operators.kmeans import KMeansSettings, fit_kmeans
from stallwatch.plans.snapshot import build_latest_snapshot


def make_points_df(spark, points):
    rows = [(i, *point) for i, point in enumerate(points)]
    return materialize(
        create_local_dataframe(spark, rows, "id int, x double, y double").repartition(3)
    )


def best_lloyd_cost(points, k, n_init=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(60):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.fixture(scope="module")
def features(scored):
    sellers = with_cluster_features(build_latest_snapshot(scored))
    return sellers.select("seller_id", *STANDARDIZED_FEATURES)


def test_centroids_use_all_rows_with_low_oversampling(spark):
    true_labels = np.repeat([0, 1, 2], [2000, 700, 300])
    points = np.array([[-9, 0], [0, 9], [9, 0]])[true_labels]
    points = points + np.random.default_rng(4).normal(size=points.shape)
    df = make_points_df(spark, points)

    model = fit_kmeans(
        df, "id", ["x", "y"], [3], KMeansSettings(starts=4, oversampling=2)
    )[3]

    labels = model.assign(df, ["x", "y"]).orderBy("id").toPandas()["cluster_id"]
    assert (labels == true_labels).all()
    assert model.means == pytest.approx(
        np.array([points[true_labels == c].mean(0) for c in range(3)])
    )


def test_outliers_get_own_clusters_and_no_cluster_is_empty(spark):
    df = make_points_df(spark, [(0.1, 0.1)] * 2000 + [(5.0, 5.0), (9.0, 0.0)])
    models = fit_kmeans(
        df, "id", ["x", "y"], [3, 5], KMeansSettings(starts=2, oversampling=1)
    )
    for model in models.values():
        assert model.sizes.tolist() == [2000, 1, 1]
        assert model.cost == pytest.approx(0, abs=1e-9)


def test_single_outlier_among_300_000_sellers_gets_own_cluster(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(300_000, 2))
    points[:, 0] += 3 * rng.integers(3, size=len(points))
    points[123_456, 1] = 3000
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    table = pa.table(
        {"id": np.arange(len(points)), "x": points[:, 0], "y": points[:, 1]}
    )
    df = materialize(spark.createDataFrame(table))

    models = fit_kmeans(df, "id", ["x", "y"], [5, 8])

    for k, max_cost_ratio in ((5, 1.10), (8, 1.15)):
        assert models[k].sizes.min() == 1
        assert models[k].cost <= max_cost_ratio * best_kmeans_plus_plus_cost(points, k)
    rerun = fit_kmeans(materialize(df.repartition(5)), "id", ["x", "y"], [5, 8])
    assert all(np.allclose(rerun[k].centres, models[k].centres) for k in models)


def best_kmeans_plus_plus_cost(points, k, n_init=20):
    """Fit k-means++ on count-weighted grid cells and return the lowest cost on the original points."""
    cells, counts = np.unique(points.round(2), axis=0, return_counts=True)
    rng, costs = np.random.default_rng(0), []

    def squared_distances(samples, centroids):
        return np.array(
            [
                np.square(samples.T - centroid[:, None]).sum(axis=0)
                for centroid in centroids
            ]
        )

    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = counts * squared_distances(cells, centroids).min(axis=0)
            centroids.append(rng.choice(cells, p=weights / weights.sum()))
        for _ in range(40):
            labels = squared_distances(cells, centroids).argmin(axis=0)
            centroids = [
                np.average(cells, 0, counts * (labels == c)) for c in np.unique(labels)
            ]
        costs.append(squared_distances(points, centroids).min(axis=0).sum())
    return min(costs)


def test_single_row_yields_one_cluster(spark):
    assert (
        fit_kmeans(make_points_df(spark, [(1.0, 2.0)]), "id", ["x", "y"], [2])[2].k == 1
    )


def test_seller_clusters_are_stable_with_cost_close_to_mllib(
    spark, model_dir, features, segments
):
    actual = (
        queries.seller_clusters(spark, model_dir).join(features, "seller_id").toPandas()
    )
    points = actual[list(STANDARDIZED_FEATURES)].to_numpy()
    labels = actual["cluster_id"].to_numpy()
    assert set(actual["k"]) == {5}
    assert set(labels) == set(range(5))

    means = np.array([points[labels == c].mean(axis=0) for c in range(5)])
    distances = np.square(points[:, None] - means).sum(axis=2)
    assert actual["squared_distance"].to_numpy() == pytest.approx(
        distances[actual.index, labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99

    assembler = VectorAssembler(
        inputCols=list(STANDARDIZED_FEATURES), outputCol="features"
    )
    mllib_model = KMeans(k=5, seed=1).fit(assembler.transform(features))
    assert actual["squared_distance"].sum() <= mllib_model.summary.trainingCost * 1.01

    previous_labels = dict(segments.select("seller_id", "cluster_id").collect())
    assert dict(zip(actual["seller_id"], labels, strict=True)) == previous_labels


def test_sweep_cost_is_close_to_lloyd_baseline(spark, model_dir, features):
    points = features.toPandas()[list(STANDARDIZED_FEATURES)].to_numpy()
    rows = queries.cluster_count_sweep(spark, model_dir).collect()
    assert [row.k for row in rows] == list(range(2, 9))
    for row in rows:
        assert row.total_scatter == pytest.approx(points.size)
        assert row.cost <= 1.05 * best_lloyd_cost(points, row.k)
        assert 1 <= row.smallest_cluster <= row.sellers / row.k <= row.largest_cluster


def test_cluster_profiles_match_member_aggregates(spark, model_dir, segments):
    sellers = segments.toPandas()
    for row in queries.cluster_profiles(spark, model_dir).collect():
        members = sellers[sellers["cluster_id"] == row.cluster_id]
        assert (row.sellers, {row.segment}) == (len(members), set(members["segment"]))
        assert row.median_lifetime_gmv == pytest.approx(
            members["lifetime_gmv"].median()
        )
        assert row.overall_median_gmv == pytest.approx(sellers["lifetime_gmv"].median())
        for score in PROFILE_SCORES:
            assert row[score] == pytest.approx(members[score].mean())


def test_first_matching_rule_sets_segment_label(spark):
    # Values: health, fulfillment, satisfaction, retention, growth and lifetime GMV (median GMV is 4).
    profiles = {
        "Champions": (70, 10, 10, 10, 90, 4),
        "Rising Stars": (70, 10, 10, 10, 65, 1),
        "Logistics Issue": (30, 40, 10, 50, 90, 9),
        "Review Risk": (30, 41, 40, 50, 50, 4),
        "At-Risk": (40, 41, 41, 50, 50, 2),
        "Stable Core": (69, 41, 41, 1, 64, 8),
    }
    columns = ", ".join(f"{name} double" for name in (*PROFILE_SCORES, "lifetime_gmv"))
    rows = [(i, *profile) for i, profile in enumerate(profiles.values())]
    actual = profile_clusters(
        create_local_dataframe(spark, rows, f"cluster_id int, {columns}")
    ).collect()
    assert [row.segment for row in sorted(actual)] == list(profiles)


def test_small_marketplaces_get_fewer_clusters():
    assert [choose_cluster_count(count) for count in (10, 149, 150, 250, 3000)] == [
        2,
        2,
        3,
        5,
        5,
    ]
