"""The quality audit: which of a seller's products draw bad reviews though they arrive on time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal, measures
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.operators.ordering import with_row_number
from stallwatch.plans.facts import SALE_KEY, with_categories
from stallwatch.plans.orders import get_dated_orders, roll_up_reviews
from stallwatch.policy import UNKNOWN
from stallwatch.sources.marketplace import Marketplace

# Two long division steps in this base distinguish any fractions with denominators below it.
_LONG_DIVISION_BASE = 10**15


def audit_products(market: Marketplace) -> DataFrame:
    """Rank each seller's products by bad reviews in excess of the count expected at the peer rate.

    Only reviewed, on-time orders are counted. Peers are all other sellers in the same category.
    """
    products = materialize(_count_reviews(market))
    seller_totals = materialize(
        products.groupBy("category", "seller_id").agg(
            *measures(own_orders="sum(reviewed_orders)", own_bad="sum(bad_orders)")
        )
    )
    category_totals = seller_totals.groupBy("category").agg(
        *measures(orders="sum(own_orders)", bad="sum(own_bad)")
    )
    peer_totals = skew_aware_lookup_join(
        seller_totals, category_totals, "category"
    ).selectExpr(
        "seller_id",
        "category",
        *fields(peer_orders="nullif(orders - own_orders, 0)", peer_bad="bad - own_bad"),
    )
    to_decimal = "CAST({} AS DECIMAL(18, 0))".format
    benchmarked = skew_aware_lookup_join(
        products, peer_totals, ["seller_id", "category"]
    ).selectExpr(
        *products.columns,
        *fields(
            peer_bad_rate="peer_bad / peer_orders",
            excess=f"{to_decimal('bad_orders')} * peer_orders - {to_decimal('reviewed_orders')} * peer_bad",
            excess_bad_orders="double(excess) / peer_orders",
            peerless="peer_orders IS NULL",
            **_fraction_sort_keys("(-excess)", "peer_orders"),
        ),
    )
    sort_keys = ["peerless", "whole", "fraction", "remainder", "product_id"]
    return with_row_number(benchmarked, "audit_rank", ["seller_id"], sort_keys).select(
        *products.columns, "peer_bad_rate", "excess_bad_orders", "audit_rank"
    )


def _count_reviews(market: Marketplace) -> DataFrame:
    on_time_orders = get_dated_orders(market.orders).filter("on_time_delivery = 1")
    reviews = roll_up_reviews(market.reviews).filter("review_score IS NOT NULL")
    items = market.items.select(*SALE_KEY, "product_id").dropna().distinct()
    review_stats = (
        skew_aware_lookup_join(
            items,
            on_time_orders.join(reviews, "order_id"),
            "order_id",
            keys_like=market.item_keys,
        )
        .groupBy("seller_id", "product_id")
        .agg(
            *measures(
                reviewed_orders="count(*)",
                bad_orders="count_if(bad_review = 1)",
                avg_review_score="avg(review_score)",
            )
        )
    )
    return with_categories(materialize(review_stats), market).selectExpr(
        "seller_id",
        "product_id",
        *fields(category=f"coalesce(category, {literal(UNKNOWN)})"),
        *review_stats.columns[2:],
    )


def _fraction_sort_keys(numerator: str, denominator: str) -> dict[str, str]:
    """Build three integer sort keys that order a fraction without floating-point rounding."""
    first_remainder = f"(({numerator} % {denominator}) * {_LONG_DIVISION_BASE})"
    second_remainder = f"(({first_remainder} % {denominator}) * {_LONG_DIVISION_BASE})"
    dividends = {
        "whole": numerator,
        "fraction": first_remainder,
        "remainder": second_remainder,
    }
    return {
        name: f"{dividend} DIV {denominator}" for name, dividend in dividends.items()
    }
