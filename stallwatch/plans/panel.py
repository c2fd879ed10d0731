"""Build the monthly panel: one row per seller and month with orders.

Sales are aggregated before any window function runs, so windows partitioned by seller, or by
seller and buyer, hold monthly rows rather than order-level rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stallwatch.functions import (
    SECONDS_PER_DAY,
    clip,
    fields,
    measures,
    month_text,
    over,
)
from stallwatch.operators.lanes import make_skew_filters
from stallwatch.operators.mode import aggregate_with_mode
from stallwatch.operators.stacking import union_all
from stallwatch.plans.facts import build_sales
from stallwatch.policy import DELAY_LIMITS, MOMENTUM_LIMIT, UNKNOWN
from stallwatch.sources.marketplace import Marketplace

PANEL_KEY = ("seller_id", "order_month")
MONTH_NUMBER = "(12 * year(order_month) + month(order_month))"
SELLER_HISTORY_WINDOW = over(["seller_id"], ["order_month"])

SALES_COLUMNS = {
    "seller_id": "string",
    "order_month": "date",
    "order_month_str": "string",
    "seller_state": "string",
    "seller_city": "string",
    "primary_category": "string",
    "gmv": "double",
    "order_count": "bigint",
    "unique_customers": "bigint",
    "item_count": "bigint",
    "avg_order_value": "double",
    "avg_freight_value": "double",
}
SERVICE_COLUMNS = {
    "delivered_rate": "double",
    "on_time_rate": "double",
    "avg_delivery_days": "double",
    "avg_delay_days": "double",
    "avg_late_days": "double",
    "avg_review_score": "double",
    "good_review_rate": "double",
    "bad_review_rate": "double",
    "repeat_order_rate": "double",
}
MOMENTUM_COLUMNS = {
    "merchant_age_months": "bigint",
    "log_gmv": "double",
    "prev_log_gmv": "double",
    "gmv_momentum": "double",
    "log_order_count": "double",
    "prev_log_order_count": "double",
    "order_momentum": "double",
}
PANEL_COLUMNS = SALES_COLUMNS | SERVICE_COLUMNS | MOMENTUM_COLUMNS


def _mean_days_sql(total_seconds: str, order_count: str) -> str:
    return f"try_divide({total_seconds}, {order_count} * {SECONDS_PER_DAY})"


# Metrics are derived from additive aggregates, so a month's sales can be pre-aggregated by any
# grouping. Each group of aggregates is followed by the metrics derived from it.
_ORDER_AGGREGATES = {
    "order_count": "count(*)",
    "item_count": "sum(item_count)",
    "_gmv": "sum(gmv)",
    "_freight": "sum(freight_value)",
}
_ORDER_METRICS = {
    "gmv": "double(_gmv)",
    "order_count": "order_count",
    "item_count": "item_count",
    "avg_order_value": "double(_gmv) / order_count",
    "avg_freight_value": "double(_freight) / order_count",
}

_DELAY_LIMITS_IN_SECONDS = [days * SECONDS_PER_DAY for days in DELAY_LIMITS]
DELIVERY_AGGREGATES = {
    "order_count": "count(*)",
    "_delivered": "count_if(is_delivered)",
    "_on_time": "count_if(on_time_delivery = 1)",
    "_timed": "count(delivery_seconds)",
    "_delivery_seconds": "sum(delivery_seconds)",
    "_promised": "count(delay_seconds)",
    "_delay_seconds": f"sum({clip('delay_seconds', *_DELAY_LIMITS_IN_SECONDS)})",
    "_late_seconds": f"sum({clip('delay_seconds', 0)})",
}
DELIVERY_METRICS = {
    "delivered_rate": "_delivered / order_count",
    "on_time_rate": "try_divide(_on_time, _delivered)",
    "avg_delivery_days": _mean_days_sql("_delivery_seconds", "_timed"),
    "avg_delay_days": f"coalesce({_mean_days_sql('_delay_seconds', '_promised')}, 0D)",
    "avg_late_days": f"coalesce({_mean_days_sql('_late_seconds', '_promised')}, 0D)",
}

REVIEW_AGGREGATES = {
    "_reviewed": "count(review_score)",
    "_stars": "sum(review_score)",
    "_good": "count_if(good_review = 1)",
    "_bad": "count_if(bad_review = 1)",
}
REVIEW_METRICS = {
    "avg_review_score": "try_divide(_stars, _reviewed)",
    "good_review_rate": "coalesce(try_divide(_good, _reviewed), 0D)",
    "bad_review_rate": "coalesce(try_divide(_bad, _reviewed), 0D)",
}

# Applied to the output of _aggregate_buyer_months. Every order after a known buyer's first with
# the seller counts as a repeat.
_HAS_KNOWN_BUYER = "customer_unique_id IS NOT NULL"
_BUYER_AGGREGATES = {
    "_buyers": f"count_if({_HAS_KNOWN_BUYER} AND NOT _last_seen <=> order_month)",
    "_repeats": f"sum(if({_HAS_KNOWN_BUYER}, order_count - int(_last_seen IS NULL), 0))",
}
_BUYER_METRICS = {
    "unique_customers": "_buyers",
    "repeat_order_rate": "_repeats / order_count",
}


def build_panel(market: Marketplace) -> DataFrame:
    """Build all monthly seller metrics, including seller location and primary category."""
    return union_all(
        with_seller_location(monthly_df, market.sellers).selectExpr(*PANEL_COLUMNS)
        for monthly_df in _summarize_months_by_skew(build_sales(market), market)
    )


def build_metrics(market: Marketplace) -> DataFrame:
    """Build the panel without location and category, skipping three tables unused in scoring."""
    return union_all(
        _summarize_months_by_skew(build_sales(market, categories=False), market)
    )


def _summarize_months_by_skew(sales: DataFrame, market: Marketplace) -> list[DataFrame]:
    """Aggregate non-skewed sellers (in a single shuffle) and any skewed sellers separately."""
    skew_filters = make_skew_filters(market.item_keys, "seller_id")
    return [
        with_momentum(summarize_months(skew_filter(sales)))
        for skew_filter in skew_filters
    ]


def summarize_months(sales: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_sales`` to seller-months, weighting orders equally.

    Review metrics, buyer metrics and the primary category are included only if ``sales`` has the
    columns they require.
    """
    input_cols = set(sales.columns)
    category_cols = ["primary_category"] if "primary_category" in input_cols else []
    aggregates = _ORDER_AGGREGATES | DELIVERY_AGGREGATES
    metrics = _ORDER_METRICS | DELIVERY_METRICS
    if "review_score" in input_cols:
        aggregates |= REVIEW_AGGREGATES
        metrics |= REVIEW_METRICS
    if "customer_unique_id" in input_cols:
        sales = _aggregate_buyer_months(sales, aggregates, category_cols)
        aggregates = {name: f"sum({name})" for name in aggregates} | _BUYER_AGGREGATES
        metrics |= _BUYER_METRICS

    if category_cols:
        monthly_df = aggregate_with_mode(
            sales,
            PANEL_KEY,
            aggregates,
            "primary_category",
            UNKNOWN,
            votes=aggregates["order_count"],
            gather_by=["seller_id"],
        )
    else:
        monthly_df = sales.groupBy(*PANEL_KEY).agg(*measures(**aggregates))
    return monthly_df.selectExpr(
        *PANEL_KEY,
        *category_cols,
        *fields(order_month_str=month_text("order_month"), **metrics),
    )


def _aggregate_buyer_months(
    sales: DataFrame, aggregates: Mapping[str, str], extra_group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by seller, buyer and month, adding the month of the pair's previous row."""
    partition_cols = ["seller_id", "customer_unique_id"]
    order_cols = ["order_month", *extra_group_cols]
    return (
        sales.groupBy(*partition_cols, *order_cols)
        .agg(*measures(**aggregates))
        .selectExpr(
            "*",
            *fields(_last_seen=f"lag(order_month) {over(partition_cols, order_cols)}"),
        )
    )


def with_momentum(monthly_df: DataFrame) -> DataFrame:
    """Add each seller's age in active months and growth since the previous active month.

    Calendar gaps are neither filled nor counted. Growth is the clipped change in ln(1 + x), or 0
    when there is no value to compare with.
    """

    def growth_sql(log_col: str) -> str:
        return f"coalesce({clip(f'{log_col} - prev_{log_col}', -MOMENTUM_LIMIT, MOMENTUM_LIMIT)}, 0D)"

    return monthly_df.selectExpr(
        "*",
        *fields(
            merchant_age_months=f"bigint(row_number() {SELLER_HISTORY_WINDOW})",
            log_gmv="log1p(gmv)",
            prev_log_gmv=f"log1p(lag(gmv) {SELLER_HISTORY_WINDOW})",
            log_order_count="log1p(order_count)",
            prev_log_order_count=f"log1p(lag(order_count) {SELLER_HISTORY_WINDOW})",
        ),
    ).selectExpr(
        "*",
        *fields(
            gmv_momentum=growth_sql("log_gmv"),
            order_momentum=growth_sql("log_order_count"),
        ),
    )


def with_seller_location(monthly_df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's state and city without normalising them, filling nulls with ``Unknown``."""
    location_cols = ["seller_state", "seller_city"]
    joined_df = monthly_df.join(
        sellers.select("seller_id", *location_cols), "seller_id", "left"
    )
    return joined_df.fillna(UNKNOWN, location_cols)
