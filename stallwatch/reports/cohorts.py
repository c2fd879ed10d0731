"""Cohort reports on each seller's latest state, by the dashboard's segment and priority filters.

``explode_cohorts`` emits one row per seller and matching filter combination. The reports group by
the filter columns, so all combinations are computed together. Each report scans its input more
than once, so the sellers DataFrame should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.functions import (
    fields,
    literal,
    lookup,
    measures,
    money_sum,
    over,
    stacked,
)
from stallwatch.operators.ordering import top_k
from stallwatch.operators.quantiles import exact_median
from stallwatch.policy import ALL, COMPONENTS, HIGH, MEDIUM, PRIORITIES

BY_PRIORITY = ("priority_filter",)
BY_SEGMENT_AND_PRIORITY = ("segment_filter", "priority_filter")
_FILTER_TO_COLUMN = {
    "segment_filter": "segment",
    "priority_filter": "intervention_priority",
}

QUEUE_LENGTH = 30

IS_FLAGGED = f"intervention_priority IN ({literal(HIGH)}, {literal(MEDIUM)})"
GMV_AT_RISK = money_sum(f"if({IS_FLAGGED}, lifetime_gmv, NULL)")


def select_cohort(
    sellers: DataFrame, segment: str = ALL, priority: str = ALL
) -> DataFrame:
    """Filter sellers by segment and priority. ``All`` disables a filter."""
    for column, value in (("segment", segment), ("intervention_priority", priority)):
        if value != ALL:
            sellers = sellers.filter(col(column) == value)
    return sellers


def explode_cohorts(sellers: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Explode each seller over ``filters``, where each takes the seller's own value and ``All``."""
    for name in filters:
        explode_expr = f"explode(array({literal(ALL)}, {_FILTER_TO_COLUMN[name]}))"
        sellers = sellers.selectExpr("*", *fields(**{name: explode_expr}))
    return sellers


def summarize_cohorts(
    sellers: DataFrame, filters: Sequence[str] = BY_PRIORITY
) -> DataFrame:
    """Compute KPIs, dominant issue counts and mean component scores for each cohort.

    Empty cohorts are included, with every metric set to 0.
    """
    exploded = explode_cohorts(sellers, filters)
    agg_exprs = {
        "gmv_at_risk": GMV_AT_RISK,
        "high_priority": f"count_if(intervention_priority = {literal(HIGH)})",
        **{
            f"{name}_issues": f"count_if(dominant_issue = {literal(name)})"
            for name in COMPONENTS
        },
        **{f"{name}_score": f"avg(coalesce({name}_score, 0))" for name in COMPONENTS},
    }
    metrics = exploded.groupBy(*filters).agg(*measures(sellers="count(*)", **agg_exprs))
    medians = exact_median(exploded, filters, "health_score", "median_health")
    return (
        _build_filter_combinations(sellers, filters)
        .join(metrics, list(filters), "left")
        .join(medians, list(filters), "left")
        .select(*filters, "sellers", "median_health", *agg_exprs)
        .fillna(0)
    )


def average_components(
    sellers: DataFrame, filters: Sequence[str] = BY_PRIORITY
) -> DataFrame:
    """Return mean component scores, unpivoted to one row per cohort and component."""
    score_columns = {name.capitalize(): f"{name}_score" for name in COMPONENTS}
    summary = summarize_cohorts(sellers, filters)
    return summary.selectExpr(
        *filters, stacked(score_columns, "component", "avg_score")
    )


def count_by(
    sellers: DataFrame, column: str, filters: Sequence[str] = BY_PRIORITY
) -> DataFrame:
    """Count each cohort's sellers by ``column``, numbering the values in code point order."""
    return (
        explode_cohorts(sellers, filters)
        .groupBy(*filters, column)
        .agg(*measures(sellers="count(*)"))
        .selectExpr(
            "*",
            *fields(
                cohort_size=f"sum(sellers) {over(filters)}",
                position=f"row_number() {over(filters, [column])}",
                share=f"sellers / sum(sellers) {over(filters)}",
            ),
        )
    )


def build_intervention_queues(
    sellers: DataFrame, within: Sequence[str] = (), queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top sellers to contact for each priority filter value and ``within`` group.

    Sellers are ranked by priority, most urgent first, then by ascending health score.
    """
    cohort_keys = [*within, *BY_PRIORITY]
    exploded = explode_cohorts(sellers, BY_PRIORITY)
    priority_rank = lookup(
        "intervention_priority", {name: i for i, name in enumerate(PRIORITIES)}
    )
    return (
        top_k(
            exploded,
            "queue_rank",
            cohort_keys,
            [priority_rank, "health_score", "seller_id"],
            queue_length,
        )
        .join(
            exploded.groupBy(*cohort_keys).agg(*measures(cohort_size="count(*)")),
            cohort_keys,
        )
        .selectExpr(
            *cohort_keys,
            "queue_rank",
            "seller_id",
            "intervention_priority",
            "health_score",
            "dominant_issue",
            *fields(shown_gmv="coalesce(nullif(lifetime_gmv, 0), gmv)"),
            "recommended_action",
            "cohort_size",
        )
    )


def _build_filter_combinations(sellers: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Cross every priority, even unused ones, with ``All`` and each segment in the data."""
    segments = create_local_dataframe(
        sellers.sparkSession, [[ALL]], "segment_filter string"
    )
    if "segment_filter" in filters:
        segments = segments.union(sellers.select("segment").distinct())
    priorities = (ALL, *PRIORITIES) if "priority_filter" in filters else (ALL,)
    explode_expr = f"explode(array({', '.join(map(literal, priorities))}))"
    return segments.selectExpr("*", *fields(priority_filter=explode_expr)).select(
        *filters
    )
