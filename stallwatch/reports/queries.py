"""Report queries, each computed from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster.workspace import materialize
from stallwatch.models.segments import segment_sellers
from stallwatch.plans.facts import build_sales
from stallwatch.plans.panel import summarize_months, with_seller_location
from stallwatch.plans.queries import load_scoring_metrics, seller_month_scores
from stallwatch.plans.scores import SCORE_COLUMNS, score_health, score_panel
from stallwatch.plans.snapshot import (
    build_latest_snapshot,
    with_lifetime_totals,
    with_playbook,
)
from stallwatch.reports import cohorts, dashboard, movement, trends
from stallwatch.reports.products import audit_products
from stallwatch.reports.reach import estimate_reach
from stallwatch.reports.risk import summarize_risk
from stallwatch.reports.shipping import diagnose_shipping
from stallwatch.sources.marketplace import Marketplace


def marketplace_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row marketplace summary: coverage, GMV and repeat purchase rates."""
    sales = build_sales(
        Marketplace.from_parquet(spark, data_dir), reviews=False, categories=False
    )
    return trends.summarize_panel(summarize_months(sales))


def monthly_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace health, sales and at-risk seller counts by month."""
    return trends.health_by_month(score_health(load_scoring_metrics(spark, data_dir)))


def band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers by month and health band."""
    return trends.bands_by_month(score_health(load_scoring_metrics(spark, data_dir)))


def change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller counts and mean scores by month and health drop driver."""
    return trends.drop_drivers_by_month(_build_scores(spark, data_dir))


def reviews_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review metrics by days of delivery delay."""
    sales = build_sales(
        Marketplace.from_parquet(spark, data_dir), buyers=False, categories=False
    )
    return trends.reviews_by_days_late(sales)


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between health bands by drop driver."""
    return movement.count_band_transitions(_build_scores(spark, data_dir))


def flagged_seller_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track health, reviews, repeat purchases and growth after a seller is flagged."""
    return movement.track_recovery(with_playbook(_build_scores(spark, data_dir)))


def shipping_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each seller's delivery time and attribute late orders to seller or carrier."""
    return diagnose_shipping(Marketplace.from_parquet(spark, data_dir))


def product_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each seller's products by excess bad reviews on orders delivered on time."""
    return audit_products(Marketplace.from_parquet(spark, data_dir))


def approx_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's monthly and lifetime distinct buyer counts."""
    sales = build_sales(
        Marketplace.from_parquet(spark, data_dir), reviews=False, categories=False
    )
    return estimate_reach(sales)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct month, state and category filter values with their sort positions."""
    market = Marketplace.from_parquet(spark, data_dir)
    seller_months = summarize_months(build_sales(market, buyers=False, reviews=False))
    return dashboard.list_filter_values(
        with_seller_location(seller_months, market.sellers)
    )


def risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four risk metrics for every combination of month, state and category filters."""
    return summarize_risk(
        with_playbook(with_lifetime_totals(seller_month_scores(spark, data_dir)))
    )


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for each priority filter value."""
    return cohorts.summarize_cohorts(_build_current_sellers(spark, data_dir)).select(
        "priority_filter", "sellers", "median_health", "gmv_at_risk", "high_priority"
    )


def weakest_driver_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers by dominant issue for each priority filter value."""
    sellers = with_playbook(build_latest_snapshot(_build_scores(spark, data_dir)))
    return cohorts.count_by(sellers, "dominant_issue").drop("cohort_size", "position")


def component_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean component scores for each priority filter value."""
    return cohorts.average_components(
        with_playbook(build_latest_snapshot(_build_scores(spark, data_dir)))
    )


def intervention_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 sellers to contact, with their issues, for each priority filter value."""
    return cohorts.build_intervention_queues(_build_current_sellers(spark, data_dir))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scored seller-month with its segment and recommendation, for BI tools."""
    return _with_segments(seller_month_scores(spark, data_dir))


def seller_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard summary card per seller."""
    return segment_sellers(seller_month_scores(spark, data_dir)).select(
        *dashboard.CARD_COLUMNS
    )


def segment_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean health score by month and current segment."""
    return trends.health_by_segment(_with_segments(_build_scores(spark, data_dir)))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers by segment for each priority filter value."""
    return cohorts.count_by(
        segment_sellers(_build_scores(spark, data_dir)), "segment"
    ).drop("share")


def segment_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs, dominant issue counts and component means by segment and priority filter."""
    sellers = segment_sellers(_build_scores(spark, data_dir))
    return cohorts.summarize_cohorts(sellers, cohorts.BY_SEGMENT_AND_PRIORITY)


def segment_intervention_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 sellers to contact for each segment and priority filter value."""
    return cohorts.build_intervention_queues(
        segment_sellers(_build_scores(spark, data_dir)), within=["segment"]
    )


def segment_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four risk metrics for every filter combination within each segment."""
    return summarize_risk(dashboard_dataset(spark, data_dir), within=["segment"])


def _build_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_panel(load_scoring_metrics(spark, data_dir))


def _build_current_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    sellers = with_playbook(build_latest_snapshot(_build_scores(spark, data_dir)))
    playbook_columns = ("dominant_issue", "recommended_action", "intervention_priority")
    return materialize(
        sellers.select(
            "seller_id", "gmv", "lifetime_gmv", *SCORE_COLUMNS, *playbook_columns
        )
    )


def _with_segments(scored: DataFrame) -> DataFrame:
    materialized = materialize(scored)
    return dashboard.attach_segments(materialized, segment_sellers(materialized))
