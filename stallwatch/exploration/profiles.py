"""Distribution and correlation profiles used to choose features for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.exploration.items import ITEM_VARIABLES, build_weighted_item_values
from stallwatch.functions import fields, literal, measures, stacked
from stallwatch.operators.profiling import profile_numeric_values, pairwise_correlations
from stallwatch.operators.quantiles import approximate_quantiles
from stallwatch.policy import ALL
from stallwatch.sources.marketplace import Marketplace

MONTH_VARIABLES = (
    "gmv",
    "avg_delay",
    "avg_review",
    "order_count",
    "repeat_rate",
    "good_review_rate",
    "health_score",
)
CORRELATED_VARIABLES = (
    "health_score",
    "avg_delay",
    "avg_review",
    "good_review_rate",
    "gmv",
)
PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_items(market: Marketplace) -> DataFrame:
    """Profile item-row delay, review score and price, before and after outlier treatment."""
    return profile_numeric_values(
        build_weighted_item_values(market, ITEM_VARIABLES), ITEM_VARIABLES, "weight"
    )


def profile_item_quantiles(market: Marketplace) -> DataFrame:
    """Compute approximate quantiles of item-row delay and price, by month and overall (``All``)."""
    period_expr = f"explode(array(order_month_str, {literal(ALL)}))"
    values_df = (
        build_weighted_item_values(market, ["raw_delay", "price"])
        # Whole days and cents have low cardinality, so pre-aggregating shrinks the sketch's input.
        .groupBy("order_month_str", "variable", "value")
        .agg(*measures(weight="sum(weight)"))
        .selectExpr("*", *fields(period=period_expr))
        .filter("period IS NOT NULL")
    )
    return approximate_quantiles(
        values_df, ["variable", "period"], "value", PROFILE_QUANTILES, "weight"
    )


def profile_months(scores: DataFrame) -> DataFrame:
    """Profile the exploratory seller-month metrics and score."""
    columns = {name: name for name in MONTH_VARIABLES}
    values_df = scores.selectExpr(stacked(columns, "variable", "value"))
    return profile_numeric_values(values_df, MONTH_VARIABLES)


def correlate_monthly_metrics(scores: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the exploratory score and its four input metrics."""
    return pairwise_correlations(scores, CORRELATED_VARIABLES)
