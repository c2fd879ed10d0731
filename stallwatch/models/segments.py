"""Seller segmentation: cluster the latest seller snapshot and label each cluster by its profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.functions import fields, first_match, lookup, measures
from stallwatch.operators.kmeans import KMeansSettings, fit_kmeans
from stallwatch.operators.quantiles import exact_median
from stallwatch.operators.scaling import fit_scalers
from stallwatch.plans.snapshot import build_latest_snapshot, with_playbook
from stallwatch.policy import PLAYBOOK, Playbook

PROFILE_SCORES = (
    "health_score",
    "fulfillment_score",
    "satisfaction_score",
    "retention_score",
    "growth_score",
)

# Snapshot columns used as clustering features.
CLUSTER_FEATURES = (
    *PROFILE_SCORES,
    "lifetime_gmv_log",
    "active_months",
    "lifetime_orders",
    "avg_late_days",
    "avg_review_score",
    "repeat_order_rate",
    "gmv_momentum",
)
STANDARDIZED_FEATURES = tuple(f"{name}_std" for name in CLUSTER_FEATURES)

MAX_CLUSTERS = 5
SELLERS_PER_CLUSTER = 50

# Rules are evaluated in order against each cluster's profile; the first match sets the label.
SEGMENT_RULES = {
    "Champions": "health_score >= 70 AND median_lifetime_gmv >= overall_median_gmv",
    "Rising Stars": "growth_score >= 65 AND health_score >= 55",
    "Logistics Issue": "fulfillment_score <= 40",
    "Review Risk": "satisfaction_score <= 40",
    "At-Risk": "health_score <= 40",
}
DEFAULT_SEGMENT = "Stable Core"

_OVERALL_CLUSTER_ID = -1


def segment_sellers(
    scored_df: DataFrame,
    max_clusters: int = MAX_CLUSTERS,
    settings: KMeansSettings = KMeansSettings(),
    playbook: Playbook = PLAYBOOK,
) -> DataFrame:
    """Return each seller's snapshot with its cluster, segment label, action and priority."""
    clustered_df = cluster_sellers(
        build_latest_snapshot(scored_df), max_clusters, settings
    )
    clustered_df = clustered_df.drop("k", "squared_distance")
    segment_by_cluster = dict(
        profile_clusters(clustered_df).select("cluster_id", "segment").collect()
    )
    segment_sql = lookup("cluster_id", segment_by_cluster, DEFAULT_SEGMENT)
    segmented_df = clustered_df.selectExpr("*", *fields(segment=segment_sql))
    return with_playbook(segmented_df, playbook)


def with_cluster_features(snapshot_df: DataFrame) -> DataFrame:
    """Materialize the snapshot and add median-imputed features, standardized across sellers."""
    materialized_df = materialize(snapshot_df)
    scalers = fit_scalers(materialized_df, CLUSTER_FEATURES)
    features = {f"{name}_std": scaler.z_score(name) for name, scaler in scalers.items()}
    return materialized_df.selectExpr("*", *fields(**features))


def choose_cluster_count(num_sellers: int, max_clusters: int = MAX_CLUSTERS) -> int:
    """Choose the number of clusters based on the number of sellers."""
    return min(max_clusters, max(2, num_sellers // SELLERS_PER_CLUSTER))


def cluster_sellers(
    snapshot_df: DataFrame,
    max_clusters: int = MAX_CLUSTERS,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Return the materialized snapshot with ``k``, ``cluster_id`` and ``squared_distance``.

    Cluster IDs are assigned in ascending order of health score.
    """
    sellers_df = with_cluster_features(snapshot_df)
    k = choose_cluster_count(sellers_df.count(), max_clusters)
    model = fit_kmeans(
        sellers_df, "seller_id", STANDARDIZED_FEATURES, [k], settings
    ).get(k)
    if model is None:
        clustered_df = sellers_df.selectExpr(
            "*", *fields(k="0", cluster_id="0", squared_distance="0D")
        )
    else:
        sellers_with_k_df = sellers_df.withColumn("k", lit(model.k))
        clustered_df = model.assign(sellers_with_k_df, STANDARDIZED_FEATURES)
    return materialize(clustered_df.drop(*STANDARDIZED_FEATURES))


def compare_cluster_counts(
    snapshot_df: DataFrame,
    cluster_counts: Sequence[int] = range(2, 9),
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Return the cost and cluster size range for each k that yields k non-empty clusters."""
    sellers_df = with_cluster_features(snapshot_df)
    models_by_k = fit_kmeans(
        sellers_df, "seller_id", STANDARDIZED_FEATURES, cluster_counts, settings
    )
    return create_local_dataframe(
        snapshot_df.sparkSession,
        [
            (
                k,
                model.sizes.sum(),
                model.total_scatter,
                model.cost,
                model.sizes.min(),
                model.sizes.max(),
            )
            for k, model in sorted(models_by_k.items())
            if model.k == k
        ],
        "k int, sellers bigint, total_scatter double, cost double,"
        " smallest_cluster bigint, largest_cluster bigint",
    )


def profile_clusters(sellers_df: DataFrame) -> DataFrame:
    """Compute the size, mean scores, median lifetime GMV and segment label of each cluster.

    ``sellers_df`` is a materialized snapshot with a non-negative ``cluster_id``, which may come from
    k-means or be supplied by the caller.
    """
    memberships_df = sellers_df.selectExpr(
        *fields(cluster_id=f"explode(array(cluster_id, {_OVERALL_CLUSTER_ID}))"),
        "lifetime_gmv",
    )
    medians_df = materialize(
        exact_median(
            memberships_df, ["cluster_id"], "lifetime_gmv", "median_lifetime_gmv"
        )
    )
    overall_median = (
        medians_df.filter(f"cluster_id = {_OVERALL_CLUSTER_ID}")
        .select("median_lifetime_gmv")
        .scalar()
    )
    # Round so that accumulated floating-point error cannot push a mean across a rule threshold.
    mean_exprs = {score: f"round(avg({score}), 11)" for score in PROFILE_SCORES}
    return (
        sellers_df.groupBy("cluster_id")
        .agg(*measures(sellers="count(*)", **mean_exprs))
        .join(medians_df, "cluster_id")
        .withColumn("overall_median_gmv", overall_median)
        .selectExpr("*", *fields(segment=first_match(SEGMENT_RULES, DEFAULT_SEGMENT)))
    )
