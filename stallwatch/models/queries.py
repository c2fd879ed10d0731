"""Segmentation and driver model queries, each computed from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.models.backtest import backtest_health
from stallwatch.models.effects import (
    estimate_on_time_gains,
    select_headline_effects,
    summarize_regressions,
    with_interpretations,
)
from stallwatch.models.importance import HealthForest, select_top_drivers
from stallwatch.models.lateness import run_lateness_study
from stallwatch.models.regressions import (
    estimate_all_coefficients,
    build_regression_sample,
    estimate_drivers,
    fit_regressions,
    rank_categories,
)
from stallwatch.models.retention import estimate_return_curves
from stallwatch.models.segments import (
    STANDARDIZED_FEATURES,
    cluster_sellers,
    compare_cluster_counts,
    profile_clusters,
    segment_sellers,
    with_cluster_features,
)
from stallwatch.plans.facts import build_sales
from stallwatch.plans.panel import summarize_months, with_momentum
from stallwatch.plans.queries import load_scoring_metrics, seller_month_scores
from stallwatch.plans.scores import score_health, score_panel
from stallwatch.plans.snapshot import build_latest_snapshot
from stallwatch.sources.marketplace import Marketplace


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve imputed and standardized features used to cluster sellers."""
    sellers_df = with_cluster_features(_build_snapshot(spark, data_dir))
    return sellers_df.select("seller_id", *STANDARDIZED_FEATURES)


def seller_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's k-means cluster and squared distance to its centroid."""
    sellers_df = cluster_sellers(_build_snapshot(spark, data_dir))
    return sellers_df.select("seller_id", "k", "cluster_id", "squared_distance")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean scores, median lifetime GMV and segment label of each cluster."""
    return profile_clusters(cluster_sellers(_build_snapshot(spark, data_dir)))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-means fit metrics for k = 2 to 8, for choosing the number of segments."""
    return compare_cluster_counts(_build_snapshot(spark, data_dir))


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's full snapshot with segment, action and priority."""
    return segment_sellers(seller_month_scores(spark, data_dir))


def driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ten raw metrics by their feature importance for the health score."""
    return HealthForest(
        score_health(load_scoring_metrics(spark, data_dir))
    ).importance()


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most important drivers of the health score."""
    return select_top_drivers(driver_importance(spark, data_dir))


def forest_health_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance model's in-sample prediction and residual for each seller-month."""
    forest = HealthForest(score_health(load_scoring_metrics(spark, data_dir)))
    return forest.predict(forest.training)


def top_category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categories to fixed-effect groups: one each for the top ten, "Other" for the rest."""
    sales_df = build_sales(
        Marketplace.from_parquet(spark, data_dir), buyers=False, reviews=False
    )
    return rank_categories(summarize_months(sales_df))


def regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller-months and columns used to fit the three regressions."""
    return build_regression_sample(_score_health_with_category(spark, data_dir))


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all regression coefficients, including category and month fixed effects."""
    return estimate_all_coefficients(_score_health_with_category(spark, data_dir))


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residuals and influence diagnostics for each regression and seller-month."""
    return fit_regressions(_score_health_with_category(spark, data_dir)).diagnostics(
        "seller_id", "month"
    )


def driver_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review, repeat purchase and health regressions with robust standard errors."""
    return summarize_regressions(_score_health_with_category(spark, data_dir))


def effect_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression effects in business units with plain-language interpretations."""
    effects_df = with_interpretations(
        estimate_drivers(_score_health_with_category(spark, data_dir))
    )
    return effects_df.select("model", "term", "effect", "unit", "interpretation")


def headline_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four regression effects shown on the dashboard."""
    return select_headline_effects(driver_regressions(spark, data_dir))


def late_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the review and health points that each currently late seller could gain."""
    return estimate_on_time_gains(_score_health_with_category(spark, data_dir))


def late_delivery_quasi_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of late delivery on reviews and buyer returns, using matched controls."""
    return run_lateness_study(Marketplace.from_parquet(spark, data_dir))


def buyer_return_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-repurchase curves by the first order's delivery and review outcome."""
    marketplace = Marketplace.from_parquet(spark, data_dir)
    return estimate_return_curves(build_sales(marketplace, categories=False))


def health_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well each month's scores predicted seller churn and retained sales."""
    return backtest_health(load_scoring_metrics(spark, data_dir))


def _build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_latest_snapshot(score_panel(load_scoring_metrics(spark, data_dir)))


def _score_health_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df = build_sales(Marketplace.from_parquet(spark, data_dir))
    return score_health(with_momentum(summarize_months(sales_df)))
