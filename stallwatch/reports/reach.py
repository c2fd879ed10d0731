"""Approximate distinct buyer counts per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, literal, measures, month_text
from stallwatch.plans.panel import PANEL_KEY
from stallwatch.policy import ALL

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay sparse and small.
SKETCH_BITS = 14


def estimate_reach(sales: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Count orders and estimate distinct buyers per seller, by month and over ``All`` time.

    Monthly HyperLogLog sketches are merged into a lifetime sketch, so sales are scanned once and
    returning buyers are not double-counted.
    """
    # Hash the ID first, because the sketch ignores empty strings as if they were null.
    buyer_hash = "if(customer_unique_id IS NULL, NULL, xxhash64(customer_unique_id))"
    period_expr = f"explode(array({month_text('order_month')}, {literal(ALL)}))"
    return (
        sales.groupBy(*PANEL_KEY)
        .agg(
            *measures(
                order_count="count(*)",
                sketch=f"hll_sketch_agg({buyer_hash}, {sketch_bits})",
            )
        )
        .selectExpr("*", *fields(period=period_expr))
        .groupBy("seller_id", "period")
        .agg(
            *measures(
                order_count="sum(order_count)",
                approx_buyers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )
