"""Repeat purchase metrics over each seller's full history, including undated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, measures
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.plans.facts import get_order_sellers
from stallwatch.plans.orders import with_buyers
from stallwatch.sources.marketplace import Marketplace

_SELLER_BUYER_KEY = ["seller_id", "customer_unique_id"]
_IS_REPEAT_BUYER = "customer_unique_id IS NOT NULL AND order_count > 1"


def find_repeat_buyers(market: Marketplace) -> DataFrame:
    """Return the seller-buyer pairs with more than one order."""
    return _count_orders(market).filter(_IS_REPEAT_BUYER)


def filter_repeat_buyers(df: DataFrame, market: Marketplace) -> DataFrame:
    """Filter ``df`` to rows whose buyer has ordered from that seller more than once."""
    filtered_df = skew_aware_lookup_join(
        df,
        find_repeat_buyers(market),
        _SELLER_BUYER_KEY,
        "semi",
        keys_like=market.item_keys,
    )
    return filtered_df.select(*df.columns)


def compute_repeat_rate(market: Marketplace) -> DataFrame:
    """Compute each seller's share of orders from repeat buyers, including their first orders."""
    return (
        _count_orders(market)
        .groupBy("seller_id")
        .agg(
            *measures(
                total_orders="sum(order_count)",
                repeat_orders=f"sum(if({_IS_REPEAT_BUYER}, order_count, 0))",
            )
        )
        .selectExpr("*", *fields(repeat_rate="repeat_orders / total_orders"))
    )


def _count_orders(market: Marketplace) -> DataFrame:
    """Count orders per seller and buyer. Null buyers are grouped into one row per seller."""
    orders = with_buyers(market.orders, market)
    sales = skew_aware_lookup_join(
        get_order_sellers(market.items), orders, "order_id", keys_like=market.item_keys
    )
    return sales.groupBy(*_SELLER_BUYER_KEY).agg(*measures(order_count="count(*)"))
