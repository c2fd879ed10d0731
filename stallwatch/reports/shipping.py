"""Shipping diagnostics: delivery time per leg and attribution of late orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import SECONDS_PER_DAY, fields, measures, seconds_between
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.operators.quantiles import exact_median
from stallwatch.plans.facts import HAS_SALE_KEY, SALE_KEY
from stallwatch.plans.orders import get_dated_orders, with_buyers
from stallwatch.plans.panel import PANEL_KEY
from stallwatch.sources.marketplace import Marketplace

_CARRIER_HANDOVER_COLUMN = "order_delivered_carrier_date"
_SHIPPING_LEGS = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", _CARRIER_HANDOVER_COLUMN),
    "transit": (_CARRIER_HANDOVER_COLUMN, "order_delivered_customer_date"),
}
# Composite key of month, seller state and customer state; null if either state is null.
_ROUTE_KEY = (
    "concat(order_month, ' ', length(seller_state), ' ', seller_state, customer_state)"
)


def diagnose_shipping(market: Marketplace) -> DataFrame:
    """Aggregate deliveries per seller-month, with mean leg durations and late orders by cause.

    A late order is attributed to the seller if carrier handover missed the shipping deadline, and
    to the carrier if it met it. Excess is transit time minus the median for that route and month.
    """
    deliveries = materialize(_build_deliveries(market))
    route_medians = exact_median(
        deliveries.filter("route IS NOT NULL"), ["route"], "transit", "usual_transit"
    )
    return (
        skew_aware_lookup_join(deliveries, route_medians, "route", "left")
        .groupBy(*PANEL_KEY)
        .agg(
            *measures(
                delivered_orders="count(*)",
                missed_handovers="count_if(missed)",
                late_orders="count_if(late)",
                seller_late="count_if(late AND missed)",
                carrier_late="count_if(late AND NOT missed)",
                unexplained_late="count_if(late AND missed IS NULL)",
                **{
                    f"avg_{leg}_days": f"avg({leg}) / {SECONDS_PER_DAY}"
                    for leg in _SHIPPING_LEGS
                },
                avg_excess_days=f"avg(transit - usual_transit) / {SECONDS_PER_DAY}",
            )
        )
    )


def _build_deliveries(market: Marketplace) -> DataFrame:
    """Build one row per seller and delivered order, with leg times in seconds, null if negative."""
    deadlines = (
        market.items.filter(HAS_SALE_KEY)
        .groupBy(*SALE_KEY)
        .agg(*measures(deadline="max(shipping_limit_date)"))
    )
    orders = with_buyers(get_dated_orders(market.orders).filter("is_delivered"), market)
    sales = skew_aware_lookup_join(
        deadlines, orders, "order_id", keys_like=market.item_keys
    )
    leg_exprs = {
        leg: f"if({b} >= {a}, {seconds_between(a, b)}, NULL)"
        for leg, (a, b) in _SHIPPING_LEGS.items()
    }
    enriched = skew_aware_lookup_join(
        sales, market.sellers, "seller_id", "left", keys_like=market.item_keys
    )
    return enriched.selectExpr(
        *PANEL_KEY,
        *fields(
            **leg_exprs,
            route=_ROUTE_KEY,
            missed=f"{_CARRIER_HANDOVER_COLUMN} > deadline",
            late="late_days > 0",
        ),
    )
