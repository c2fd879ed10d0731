"""Risk metrics for every combination of the month, state and category filters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal, measures, over
from stallwatch.operators.quantiles import exact_median
from stallwatch.policy import ALL, AT_RISK
from stallwatch.reports.cohorts import GMV_AT_RISK
from stallwatch.reports.dashboard import FILTER_COLUMNS


def summarize_risk(seller_months: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute active and at-risk sellers, median health and GMV at risk per filter combination.

    Inactive filters appear as ``All``, and ``filters_on`` is a bitmask of the active filters.
    Each seller is counted once per combination, using their latest matching month, which is why
    this is not a plain ``cube``.

    Args:
        seller_months: Scored seller-months with ``intervention_priority`` and ``lifetime_gmv``.
        within: Additional seller-level grouping columns, such as the segment.
    """
    group_keys = [*within, "filters_on", *FILTER_COLUMNS]
    exploded = _explode_filter_combinations(seller_months, within)
    metrics = exploded.groupBy(*group_keys).agg(
        *measures(
            active_sellers="count(*)",
            at_risk_sellers=f"count_if(health_band = {literal(AT_RISK)})",
            gmv_at_risk=GMV_AT_RISK,
        )
    )
    medians = exact_median(exploded, group_keys, "health_score", "median_health")
    return metrics.join(medians, group_keys).select(
        *group_keys, "active_sellers", "at_risk_sellers", "median_health", "gmv_at_risk"
    )


def _explode_filter_combinations(
    seller_months: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Emit each seller-month once per filter combination in which it is the seller's latest."""
    is_latest_exprs = []
    for filter_flags in product((False, True), repeat=len(FILTER_COLUMNS)):
        active_filters = [
            name
            for name, is_active in zip(FILTER_COLUMNS, filter_flags, strict=True)
            if is_active
        ]
        is_latest = f"order_month_str = max(order_month_str) {over(['seller_id', *active_filters])}"
        is_latest_exprs.append(
            "true" if "order_month_str" in active_filters else is_latest
        )

    columns = [
        *within,
        "health_score",
        "health_band",
        "intervention_priority",
        "lifetime_gmv",
    ]
    marked = seller_months.selectExpr(
        *columns,
        *FILTER_COLUMNS,
        *fields(_marks=f"array({', '.join(is_latest_exprs)})"),
    )
    filter_value_exprs = {
        name: f"if(getbit(filters_on, {bit}) = 1, {name}, {literal(ALL)})"
        for bit, name in enumerate(reversed(FILTER_COLUMNS))
    }
    return (
        materialize(marked)
        .selectExpr("*", "posexplode(_marks) AS (filters_on, _counts)")
        .filter("_counts")
        .selectExpr(*columns, "filters_on", *fields(**filter_value_exprs))
    )
