"""Entry points for the core tables, each computed from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.plans.facts import (
    ROLLUP_FIELDS,
    SALE_KEY,
    build_facts,
    build_sales,
    categorize_lines,
    roll_up_lines_with_category,
    with_purchase_sequence,
)
from stallwatch.plans.orders import (
    DELIVERY_MEASURES,
    with_delivery_measures,
    parse_orders,
    roll_up_reviews,
)
from stallwatch.plans.panel import (
    MOMENTUM_COLUMNS,
    PANEL_KEY,
    SALES_COLUMNS,
    build_metrics,
    build_panel,
    summarize_months,
    with_momentum,
    with_seller_location,
)
from stallwatch.plans.point_in_time import score_point_in_time
from stallwatch.plans.scores import (
    DELTA_COLUMNS,
    SCORE_COLUMNS,
    report_scaler_stats,
    score_panel,
    score_panel_approximately,
    standardize_panel,
)
from stallwatch.plans.snapshot import (
    RECOMMENDATION_COLUMNS,
    build_latest_snapshot,
    with_playbook,
)
from stallwatch.policy import COMPOSITES, SCORECARD
from stallwatch.sources.marketplace import Marketplace


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's five parsed timestamps, purchase month and count of parse failures."""
    orders = parse_orders(Marketplace.from_parquet(spark, data_dir).orders)
    return orders.drop("customer_id", "order_status")


def delivery_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery flags, delivery duration and delay."""
    orders = with_delivery_measures(Marketplace.from_parquet(spark, data_dir).orders)
    return orders.select("order_id", *DELIVERY_MEASURES)


def order_line_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its product category, translated to English where available."""
    return categorize_lines(Marketplace.from_parquet(spark, data_dir)).select(
        "order_id",
        "order_item_id",
        "seller_id",
        "product_id",
        "product_category_name",
        "category",
    )


def order_seller_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, freight, counts and primary category per order and seller."""
    market = Marketplace.from_parquet(spark, data_dir)
    return roll_up_lines_with_category(market).selectExpr(*ROLLUP_FIELDS)


def order_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed order's mean score, review count and good/bad review flags."""
    reviews = roll_up_reviews(Marketplace.from_parquet(spark, data_dir).reviews)
    return reviews.select(
        "order_id", "review_score", "review_count", "good_review", "bad_review"
    )


def repeat_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sequence number in the buyer's purchase history with the seller."""
    market = Marketplace.from_parquet(spark, data_dir)
    sales = build_sales(market, reviews=False, categories=False)
    return with_purchase_sequence(
        sales.select(*SALE_KEY, "customer_unique_id", "order_purchase_timestamp"),
        market,
    )


def order_seller_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact table, with one row per order and seller."""
    return build_facts(Marketplace.from_parquet(spark, data_dir))


def seller_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, orders, buyers, items, location and primary category per seller-month."""
    market = Marketplace.from_parquet(spark, data_dir)
    monthly_df = summarize_months(build_sales(market, reviews=False))
    return with_seller_location(monthly_df, market.sellers).select(*SALES_COLUMNS)


def seller_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's age and growth between consecutive active months."""
    market = Marketplace.from_parquet(spark, data_dir)
    sales = build_sales(market, buyers=False, reviews=False, categories=False)
    return with_momentum(summarize_months(sales)).select(*PANEL_KEY, *MOMENTUM_COLUMNS)


def seller_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly panel: sales, fulfillment, satisfaction, retention and momentum."""
    return build_panel(Marketplace.from_parquet(spark, data_dir))


def load_scoring_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly panel columns used by scoring, models and most reports."""
    return build_metrics(Marketplace.from_parquet(spark, data_dir)).selectExpr(
        *PANEL_KEY,
        "order_month_str",
        "gmv",
        "order_count",
        "log_gmv",
        *SCORECARD.metrics,
    )


def metric_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value, mean and standard deviation used to standardise each scored metric."""
    return report_scaler_stats(load_scoring_metrics(spark, data_dir))


def metric_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller-month's z-scores for the metrics, components and overall health."""
    z_columns = [f"{name}_z" for name in (*SCORECARD.metrics, *COMPOSITES)]
    return standardize_panel(load_scoring_metrics(spark, data_dir)).select(
        *PANEL_KEY, *z_columns
    )


def percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller-month's five exact percentile scores and health band."""
    return score_panel(load_scoring_metrics(spark, data_dir)).select(
        *PANEL_KEY, *SCORE_COLUMNS, "health_band"
    )


def approx_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentile scores accurate to 0.5 points, for panels too expensive to sort."""
    scored_df = score_panel_approximately(load_scoring_metrics(spark, data_dir))
    return scored_df.select(*PANEL_KEY, "health_z", *SCORE_COLUMNS, "health_band")


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health scores as of each month, unaffected by later months."""
    return score_point_in_time(load_scoring_metrics(spark, data_dir))


def health_drop_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score deltas, the component driving any health decline, and the weakest component."""
    scored_df = score_panel(load_scoring_metrics(spark, data_dir))
    return scored_df.select(
        *PANEL_KEY, *DELTA_COLUMNS, "health_drop_driver", "dominant_issue"
    )


def actions_and_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playbook's recommended action and priority for each seller-month."""
    return with_playbook(score_panel(load_scoring_metrics(spark, data_dir))).select(
        *RECOMMENDATION_COLUMNS
    )


def seller_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly panel with scores, score deltas and their drivers."""
    return score_panel(seller_month_metrics(spark, data_dir))


def latest_seller_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's most recent scored month, with lifetime totals."""
    return build_latest_snapshot(seller_month_scores(spark, data_dir))
