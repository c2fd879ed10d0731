"""Sales fact table, with one row per order and seller.

Order lines and reviews are aggregated separately before they are joined. This avoids join fan-out,
and an order with millions of either enters the joins as one row per seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, measures
from stallwatch.operators.joins import (
    KeySkewProbe,
    find_hot_keys,
    skew_aware_lookup_join,
)
from stallwatch.operators.mode import aggregate_with_mode
from stallwatch.operators.ordering import with_row_number
from stallwatch.plans.orders import (
    DELIVERY_MEASURES,
    get_dated_orders,
    roll_up_reviews,
    with_buyers,
)
from stallwatch.policy import UNKNOWN
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import ORDER_TIMESTAMP_COLUMNS

SALE_KEY = ("order_id", "seller_id")
HAS_SALE_KEY = "order_id IS NOT NULL AND seller_id IS NOT NULL"

# Monetary amounts stay decimal until output, so that sums are exact to the cent.
_LINE_AGGREGATES = {
    "gmv": "coalesce(sum(price), 0)",
    "freight_value": "coalesce(sum(freight_value), 0)",
    "item_count": "count(order_item_id)",
}

ROLLUP_FIELDS = (
    *SALE_KEY,
    *fields(gmv="double(gmv)", freight_value="double(freight_value)"),
    "item_count",
    "product_count",
    "primary_category",
)


def translate_products(market: Marketplace) -> DataFrame:
    """Return each product with its English category name, or null if there is no translation."""
    return skew_aware_lookup_join(
        market.products, market.translations, "product_category_name", "left"
    )


def categorize_lines(market: Marketplace) -> DataFrame:
    """Add each line's local category name and its ``category``: English if known, else local."""
    return with_categories(market.items, market, market.item_keys)


def with_categories(
    df: DataFrame, market: Marketplace, skew_probe: KeySkewProbe | None = None
) -> DataFrame:
    """Add the columns of ``categorize_lines`` to any DataFrame that has a ``product_id``."""
    category_sql = "coalesce(product_category_name_english, product_category_name)"
    categories = translate_products(market).selectExpr(
        "product_id", "product_category_name", *fields(category=category_sql)
    )
    return skew_aware_lookup_join(
        df, categories, "product_id", "left", keys_like=skew_probe
    )


def get_order_sellers(items: DataFrame) -> DataFrame:
    """Return the distinct sellers of each order."""
    return items.filter(HAS_SALE_KEY).select(*SALE_KEY).distinct()


def partition_lines_by_order(lines: DataFrame, market: Marketplace) -> DataFrame:
    """Drop lines with a null sale key and repartition by order, unless ``order_id`` may be skewed.

    The subsequent aggregation and the join to orders both reuse this shuffle.
    """
    valid_lines = lines.filter(HAS_SALE_KEY)
    return (
        valid_lines.repartition("order_id")
        if market.item_keys.is_even("order_id")
        else valid_lines
    )


def roll_up_lines(items: DataFrame) -> DataFrame:
    """Aggregate GMV, freight and item count by order and seller."""
    return (
        items.filter(HAS_SALE_KEY).groupBy(*SALE_KEY).agg(*measures(**_LINE_AGGREGATES))
    )


def roll_up_lines_with_category(market: Marketplace) -> DataFrame:
    """Like ``roll_up_lines``, but add the distinct product count and most frequent category."""
    lines = partition_lines_by_order(categorize_lines(market), market)
    partition_cols = ["order_id"] if market.item_keys.is_even("order_id") else SALE_KEY
    # Each product has one category, so distinct product counts are additive across categories.
    aggregates = {**_LINE_AGGREGATES, "product_count": "count(DISTINCT product_id)"}
    categorized_lines = lines.withColumnRenamed("category", "primary_category")
    return aggregate_with_mode(
        categorized_lines,
        SALE_KEY,
        aggregates,
        "primary_category",
        UNKNOWN,
        gather_by=partition_cols,
    )


def build_sales(
    market: Marketplace,
    *,
    buyers: bool = True,
    reviews: bool = True,
    categories: bool = True,
) -> DataFrame:
    """Build one row per dated order and seller, with order timestamps and delivery metrics.

    Set a flag to False to skip a join whose columns are not needed.
    """
    orders = get_dated_orders(market.orders)
    if buyers:
        orders = with_buyers(orders, market)
    # The joins on order_id run last and consecutively, so they share one shuffle of the orders.
    if reviews:
        orders = orders.join(roll_up_reviews(market.reviews), "order_id", "left")
    if categories:
        lines = roll_up_lines_with_category(market)
    else:
        lines = roll_up_lines(partition_lines_by_order(market.items, market))
    return skew_aware_lookup_join(lines, orders, "order_id", keys_like=market.item_keys)


def with_purchase_sequence(
    sales: DataFrame, market: Marketplace | None = None
) -> DataFrame:
    """Number each buyer's orders with each seller, and flag all but the first as repeats.

    Orders from unknown buyers get a null number and are never repeats. If the source ``market`` is
    given, the sales are materialized and checked for hot seller-buyer pairs only when its tables
    show that one is possible.
    """
    numbered_sales = with_row_number(
        sales,
        "customer_seller_order_number",
        by=["seller_id", "customer_unique_id"],
        order_by=["order_purchase_timestamp", "order_id"],
        may_be_hot=market is None or _may_have_hot_pair(market),
    )
    return numbered_sales.selectExpr(
        "*",
        *fields(is_repeat_order="coalesce(customer_seller_order_number > 1, false)"),
    )


def build_facts(market: Marketplace) -> DataFrame:
    """Build the full fact table.

    It includes revenue, category, delivery, review, buyer, location and repeat-purchase columns.
    """
    seller_locations = market.sellers.select("seller_id", "seller_city", "seller_state")
    sales = skew_aware_lookup_join(
        build_sales(market),
        seller_locations,
        "seller_id",
        "left",
        keys_like=market.item_keys,
    )
    return with_purchase_sequence(
        sales.selectExpr(
            *ROLLUP_FIELDS,
            "customer_id",
            "order_status",
            *ORDER_TIMESTAMP_COLUMNS,
            "review_score",
            "review_count",
            "customer_unique_id",
            "customer_state",
            "seller_city",
            "seller_state",
            "order_month",
            *DELIVERY_MEASURES,
            "good_review",
            "bad_review",
        ),
        market,
    )


def _may_have_hot_pair(market: Marketplace) -> bool:
    """Return whether a seller-buyer pair could be a hot key.

    This requires both a hot seller and a hot buyer. A buyer can be hot through one account with
    many orders or through many accounts.
    """
    return bool(
        market.item_keys.hot("seller_id").keys() - {None}
        and (
            market.order_keys.hot("customer_id").keys() - {None}
            or find_hot_keys(market.accounts, "customer_unique_id").keys() - {None}
        )
    )
