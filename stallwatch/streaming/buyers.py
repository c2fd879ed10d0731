"""Purchase history per seller and buyer, maintained from a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import HIGH_COMPRESSION_CODEC, materialize
from stallwatch.functions import fields, measures
from stallwatch.plans.orders import get_dated_orders, with_buyers
from stallwatch.sources.marketplace import Marketplace
from stallwatch.streaming.runtime import Destination, LiveTable
from stallwatch.streaming.sellers import prefilter_market, explode_by_seller

PAIR_KEY = ("seller_id", "customer_unique_id")
_PURCHASE_COLUMNS = ("order_id", "customer_unique_id", "order_purchase_timestamp")


def track_repeat_orders(
    orders: DataFrame, market: Marketplace, destination: Destination
) -> LiveTable:
    """Track the first purchase, last purchase and order count per seller and known buyer.

    The state for each pair is a min, a max and a count, regardless of history length. An earlier
    order that arrives late simply becomes the new minimum.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        filtered_market = prefilter_market(
            market, batch_df, "customer_id", "buyer_accounts"
        )
        purchases = with_buyers(
            get_dated_orders(batch_df),
            filtered_market.with_tables(market_orders=batch_df),
        )
        return (
            explode_by_seller(
                materialize(
                    purchases.select(*_PURCHASE_COLUMNS).dropna(),
                    HIGH_COMPRESSION_CODEC,
                ),
                market,
            )
            .groupBy(*PAIR_KEY)
            .agg(
                *measures(
                    earliest="min(struct(order_purchase_timestamp, order_id))",
                    last_purchase="max(order_purchase_timestamp)",
                    order_count="count(*)",
                )
            )
        )

    merge_functions = {"earliest": "min", "last_purchase": "max", "order_count": "sum"}
    output_exprs = fields(
        first_order_id="earliest.order_id",
        first_purchase="earliest.order_purchase_timestamp",
        last_purchase="last_purchase",
        order_count="order_count",
        repeat_orders="order_count - 1",
    )
    return destination.accumulate(
        orders, aggregate_batch, PAIR_KEY, merge_functions, output_exprs
    )
