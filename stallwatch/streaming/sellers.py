"""Joins between a micro-batch and static tables, prefiltered so only affected rows are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.operators.touched import AffectedKeys
from stallwatch.plans.facts import partition_lines_by_order, get_order_sellers
from stallwatch.sources.marketplace import Marketplace


def prefilter_market(
    market: Marketplace, batch_df: DataFrame, join_key: str, *table_names: str
) -> Marketplace:
    """Return ``market`` with the named tables prefiltered to join ``batch_df`` on ``join_key``."""
    affected_keys = AffectedKeys(batch_df, [join_key])
    return market.with_tables(
        **{name: affected_keys.narrow(market.table(name)) for name in table_names}
    )


def explode_by_seller(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Expand a batch of orders to one row per order and distinct seller."""
    lines = prefilter_market(market, orders, "order_id", "order_items").items
    if market.item_keys.is_even("order_id"):
        return get_order_sellers(partition_lines_by_order(lines, market)).join(
            orders, "order_id"
        )
    return skew_aware_lookup_join(
        materialize(get_order_sellers(lines)), orders, "order_id"
    )
