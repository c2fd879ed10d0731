"""Monthly sales, delivery and review metrics per seller, maintained from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, measures
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.operators.touched import AffectedKeys
from stallwatch.plans.facts import HAS_SALE_KEY, SALE_KEY, build_sales
from stallwatch.plans.orders import (
    RAW_REVIEW_SCORE,
    get_dated_orders,
    with_review_flags,
)
from stallwatch.plans.panel import (
    DELIVERY_METRICS,
    DELIVERY_AGGREGATES,
    PANEL_KEY,
    REVIEW_METRICS,
    REVIEW_AGGREGATES,
)
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.versioned import VersionedTable
from stallwatch.streaming.runtime import Destination, LiveTable
from stallwatch.streaming.sellers import prefilter_market, explode_by_seller


def track_sales(
    lines: DataFrame, market: Marketplace, destination: Destination
) -> LiveTable:
    """Track GMV, item count and exact distinct order count per seller-month from line items.

    Structured Streaming does not support distinct aggregations. Instead, line items are deduplicated
    by order and seller, and each new pair emits one extra marker row that counts the order.
    """
    lines = lines.filter(HAS_SALE_KEY)
    new_orders = (
        lines.select(*SALE_KEY).distinct().selectExpr("*", *fields(is_new_order="true"))
    )
    events = lines.select(*SALE_KEY, "price", "order_item_id").unionByName(
        new_orders, allowMissingColumns=True
    )
    agg_exprs = {
        "gmv": "sum(price)",
        "item_count": "count(order_item_id)",
        "order_count": "count(is_new_order)",
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate so that a hot order key reaches the join as one row per seller.
        sales = materialize(batch_df.groupBy(*SALE_KEY).agg(*measures(**agg_exprs)))
        orders = prefilter_market(market, sales, "order_id", "market_orders").orders
        dated_sales = skew_aware_lookup_join(
            sales, get_dated_orders(orders), "order_id"
        )
        return dated_sales.groupBy(*PANEL_KEY).agg(
            *measures(**{name: f"sum({name})" for name in agg_exprs})
        )

    output_exprs = [
        *fields(gmv="coalesce(double(gmv), 0D)"),
        "item_count",
        "order_count",
    ]
    merge_functions = dict.fromkeys(agg_exprs, "sum")
    return destination.accumulate(
        events, aggregate_batch, PANEL_KEY, merge_functions, output_exprs
    )


def track_fulfillment(
    orders: DataFrame, market: Marketplace, destination: Destination
) -> LiveTable:
    """Track delivered rate, on-time rate and average delay per seller-month from an order stream."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        sales = explode_by_seller(get_dated_orders(batch_df), market)
        return sales.groupBy(*PANEL_KEY).agg(*measures(**DELIVERY_AGGREGATES))

    metric_names = ("delivered_rate", "on_time_rate", "avg_late_days")
    output_exprs = [
        "order_count",
        *fields(**{name: DELIVERY_METRICS[name] for name in metric_names}),
    ]
    merge_functions = dict.fromkeys(DELIVERY_AGGREGATES, "sum")
    return destination.accumulate(
        orders, aggregate_batch, PANEL_KEY, merge_functions, output_exprs
    )


def track_satisfaction(
    reviews: DataFrame, market: Marketplace, destination: Destination
) -> LiveTable:
    """Track review metrics per seller and purchase month from a review stream.

    A new review can reclassify an order from good to bad, which a running total cannot retract.
    The stream therefore keeps each order's mean score, a table stores the sales with their current
    review flags, and the seller-months affected by a batch are re-aggregated from that table.
    """
    spark = reviews.sparkSession
    reviewed_sales_table = VersionedTable(
        spark, destination.path("reviewed_sales"), [*PANEL_KEY, "order_id"]
    )
    metrics_table = VersionedTable(spark, destination.path(), PANEL_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        filtered_market = prefilter_market(
            market, batch_df, "order_id", "market_orders", "order_items"
        )
        sales = build_sales(
            filtered_market, buyers=False, reviews=False, categories=False
        )
        dated_sales = materialize(sales.select(*SALE_KEY, "order_month"))
        reviewed_sales_table.upsert(
            skew_aware_lookup_join(
                dated_sales, with_review_flags(batch_df), "order_id"
            ),
            batch_id,
        )
        affected_months = AffectedKeys(
            reviewed_sales_table.written_in(batch_id), PANEL_KEY
        )
        metrics = (
            reviewed_sales_table.read(keep=affected_months.narrow)
            .groupBy(*PANEL_KEY)
            .agg(*measures(**REVIEW_AGGREGATES))
            .selectExpr(
                *PANEL_KEY, *fields(reviewed_orders="_reviewed", **REVIEW_METRICS)
            )
        )
        metrics_table.upsert(affected_months.confirm(metrics), batch_id)

    order_mean_scores = (
        reviews.filter(f"order_id IS NOT NULL AND {RAW_REVIEW_SCORE} IS NOT NULL")
        .groupBy("order_id")
        .agg(*measures(mean_score="avg(review_score)"))
    )
    return LiveTable(
        destination.for_each_batch(order_mean_scores, process_batch), metrics_table.read
    )
