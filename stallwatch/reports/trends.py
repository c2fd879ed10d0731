"""Marketplace-wide aggregates and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal, measures, money_sum, over
from stallwatch.operators.quantiles import exact_median
from stallwatch.plans.scores import SCORE_COLUMNS
from stallwatch.policy import AT_RISK, DELAY_LIMITS, NO_DECLINE

_MONTH_COLUMN = "order_month_str"


def health_by_month(scored: DataFrame) -> DataFrame:
    """Aggregate health, sales and at-risk sellers by month. Means weight all sellers equally."""
    input_columns = (
        "health_score",
        "health_band",
        "gmv",
        "order_count",
        "avg_review_score",
        "on_time_rate",
    )
    materialized = materialize(scored.select(_MONTH_COLUMN, *input_columns))
    agg_exprs = {
        "gmv": money_sum("gmv"),
        "orders": "sum(order_count)",
        "active_merchants": "count(*)",
        "at_risk_merchants": f"count_if(health_band = {literal(AT_RISK)})",
        "avg_review_score": "avg(avg_review_score)",
        "on_time_rate": "avg(on_time_rate)",
    }
    return (
        materialized.groupBy(_MONTH_COLUMN)
        .agg(*measures(avg_health="avg(health_score)", **agg_exprs))
        .join(
            exact_median(
                materialized, [_MONTH_COLUMN], "health_score", "median_health"
            ),
            _MONTH_COLUMN,
        )
        .select(_MONTH_COLUMN, "avg_health", "median_health", *agg_exprs)
    )


def health_by_segment(dashboard: DataFrame) -> DataFrame:
    """Compute the mean health score by month and current segment."""
    return dashboard.groupBy(_MONTH_COLUMN, "segment").agg(
        *measures(avg_health="avg(health_score)", merchant_months="count(*)")
    )


def bands_by_month(scored: DataFrame) -> DataFrame:
    """Compute the count and share of each month's sellers in each health band."""
    counts = scored.groupBy(_MONTH_COLUMN, "health_band").agg(
        *measures(sellers="count(*)")
    )
    return counts.selectExpr(
        "*", *fields(share=f"sellers / sum(sellers) {over([_MONTH_COLUMN])}")
    )


def drop_drivers_by_month(scored: DataFrame) -> DataFrame:
    """Aggregate seller counts, GMV and mean scores by month and health drop driver."""
    health_drop_expr = (
        f"if(health_drop_driver = {literal(NO_DECLINE)}, NULL, -health_score_delta)"
    )
    return scored.groupBy(_MONTH_COLUMN, "health_drop_driver").agg(
        *measures(
            sellers="count(*)",
            gmv=money_sum("gmv"),
            **{score: f"avg({score})" for score in SCORE_COLUMNS},
            avg_health_drop=f"avg({health_drop_expr})",
        )
    )


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Summarize the panel's coverage, total GMV and repeat purchase rates in one row."""
    return panel.agg(
        *measures(
            seller_months="count(*)",
            sellers="count(DISTINCT seller_id)",
            months="count(DISTINCT order_month)",
            total_gmv=money_sum("gmv"),
            avg_repeat_order_rate="avg(repeat_order_rate)",
            share_with_repeat="avg(int(repeat_order_rate > 0))",
        )
    )


def reviews_by_days_late(sales: DataFrame) -> DataFrame:
    """Aggregate review metrics by days late, rounded up. The last bucket includes longer delays."""
    return (
        sales.filter("late_days IS NOT NULL")
        .selectExpr(
            "*", *fields(days_late=f"int(least(ceil(late_days), {max(DELAY_LIMITS)}))")
        )
        .groupBy("days_late")
        .agg(
            *measures(
                order_count="count(*)",
                reviewed_count="count(review_score)",
                avg_review_score="avg(review_score)",
                good_review_rate="avg(good_review)",
                bad_review_rate="avg(bad_review)",
            )
        )
    )
