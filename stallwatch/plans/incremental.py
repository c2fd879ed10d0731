"""Incrementally update monthly seller aggregates without rejoining the full history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators.joins import KeySkewProbe
from stallwatch.operators.lanes import make_skew_filters
from stallwatch.operators.stacking import union_all
from stallwatch.operators.touched import AffectedKeys
from stallwatch.plans.facts import SALE_KEY, build_sales
from stallwatch.plans.panel import summarize_months, with_momentum
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import ORDER_TABLES
from stallwatch.sources.versioned import VersionedTable

# Sales columns required by ``summarize_months``.
_SALE_COLUMNS = (
    *SALE_KEY,
    "order_month",
    "customer_unique_id",
    "gmv",
    "freight_value",
    "item_count",
    "is_delivered",
    "on_time_delivery",
    "delivery_seconds",
    "delay_seconds",
    "review_score",
    "good_review",
    "bad_review",
)


class IncrementalSalesTable:
    """A persisted sales table, updated incrementally by order.

    Only orders referenced by new rows are rejoined, and only their sellers are re-aggregated. All
    of a seller's months are recomputed together, because a late-arriving line can change the age,
    momentum and repeat rate of every later month.
    """

    def __init__(self, spark: SparkSession, path: str, categories: bool = True) -> None:
        self._sales = VersionedTable(spark, path, SALE_KEY)
        self._categories = categories

    def revise(
        self, market: Marketplace, changed_orders: DataFrame, version: int
    ) -> DataFrame:
        """Rebuild and upsert the sales of ``changed_orders``, and return all months of their sellers.

        ``market`` holds all data received up to and including ``version``.
        """
        affected_orders = AffectedKeys(changed_orders, ["order_id"])
        tables = {
            name: affected_orders.narrow(market.table(name)) for name in ORDER_TABLES
        }
        accounts = AffectedKeys(tables["market_orders"], ["customer_id"]).narrow(
            market.accounts
        )
        filtered_market = market.with_tables(**tables, buyer_accounts=accounts)
        candidate_sales = build_sales(filtered_market, categories=self._categories)
        sales = affected_orders.confirm(candidate_sales, filtered_market.item_keys)
        category_cols = ["primary_category"] if self._categories else []
        self._sales.upsert(sales.select(*_SALE_COLUMNS, *category_cols), version)

        affected_sellers = AffectedKeys(self._sales.written_in(version), ["seller_id"])

        def build_seller_months(
            skew_filter: Callable[[DataFrame], DataFrame],
        ) -> DataFrame:
            # Merging the versions of a sale reuses the skew filter's shuffle by seller.
            history = self._sales.read(
                as_of=version, keep=lambda df: skew_filter(affected_sellers.narrow(df))
            )
            return affected_sellers.confirm(with_momentum(summarize_months(history)))

        return union_all(
            map(
                build_seller_months,
                make_skew_filters(KeySkewProbe(market.items, "seller_id"), "seller_id"),
            )
        )
