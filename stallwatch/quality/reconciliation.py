"""Order line reconciliation: dropped lines and control totals for each pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.exploration.items import aggregate_seller_orders
from stallwatch.functions import (
    fields,
    first_match,
    literal,
    measures,
    money_sum,
    parse_timestamp,
)
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.operators.stacking import union_all
from stallwatch.plans.facts import build_sales
from stallwatch.plans.panel import build_metrics
from stallwatch.plans.scores import score_health
from stallwatch.plans.snapshot import build_latest_snapshot
from stallwatch.sources.marketplace import Marketplace

# Evaluated in order: each line is assigned the first matching reason.
DROP_REASONS = {
    "no_order_id": "order_id IS NULL",
    "no_seller_id": "seller_id IS NULL",
    "unknown_order": "is_dated IS NULL",
    "no_purchase_time": "NOT is_dated",
}


def find_dropped_lines(market: Marketplace) -> DataFrame:
    """Return the order lines excluded from seller metrics, each with its drop reason."""
    orders = market.orders.selectExpr(
        "order_id",
        *fields(
            raw_purchase_time="order_purchase_timestamp",
            is_dated=f"{parse_timestamp('order_purchase_timestamp')} IS NOT NULL",
        ),
    )
    return (
        skew_aware_lookup_join(market.items, orders, "order_id", "left")
        .selectExpr(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            *fields(reason=first_match(DROP_REASONS)),
            "raw_purchase_time",
        )
        .filter("reason IS NOT NULL")
    )


def reconcile_stages(market: Marketplace) -> DataFrame:
    """Return the row count, seller count and GMV at each pipeline stage.

    GMV must match across facts, scores and snapshot, and must equal the raw total once dropped
    lines are added. ``item_review_rows`` may be higher because it repeats a line for every review.
    """
    scored_df = score_health(build_metrics(market))
    facts = build_sales(market, buyers=False, reviews=False, categories=False)
    return union_all(
        [
            _summarize_stage("order_items", market.items, "price"),
            _summarize_stage(
                "dropped_order_lines", find_dropped_lines(market), "price"
            ),
            _summarize_stage("order_seller_facts", facts, "gmv"),
            _summarize_stage("seller_month_scores", scored_df, "gmv"),
            _summarize_stage(
                "latest_seller_snapshot",
                build_latest_snapshot(scored_df),
                "lifetime_gmv",
            ),
            _summarize_stage(
                "item_review_rows",
                aggregate_seller_orders(market),
                "gmv",
                weight="item_rows",
            ),
        ]
    )


def _summarize_stage(
    stage: str, df: DataFrame, amount_col: str, weight: str = "1"
) -> DataFrame:
    return df.agg(
        *measures(
            stage=literal(stage),
            row_count=f"coalesce(sum({weight}), 0)",
            sellers="count(DISTINCT seller_id)",
            total_gmv=money_sum(amount_col),
        )
    )
