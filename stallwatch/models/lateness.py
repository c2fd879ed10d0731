"""Quasi-experiment estimating the effect of an on-time seller starting to deliver late.

Regressions compare late sellers with on-time sellers, who may differ in many other ways. This study
uses only seller-months that follow a fully on-time month. Those with a late delivery form the
treatment group and those that stay on time form the control group. They are matched on month, prior
size and prior reviews, and in the stricter specifications also on category and state.

Outcomes are changes from the seller's own previous month, so time-invariant differences between
sellers cancel out (difference-in-differences). The estimate is causal under the parallel trends
assumption: without the late deliveries, matched sellers would have changed in the same way. The
placebo outcome tests this. It is the change in reviews between two on-time months before treatment,
so its effect should be near zero.

Buyer returns are measured over a fixed follow-up window. The baseline is the last month whose window
ended before the month under study, so post-treatment purchases cannot leak into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal, measures, over, stacked
from stallwatch.operators.matching import estimate_matched_effects
from stallwatch.plans.facts import build_sales
from stallwatch.plans.panel import (
    MONTH_NUMBER,
    PANEL_KEY,
    SELLER_HISTORY_WINDOW,
    summarize_months,
    with_seller_location,
)
from stallwatch.sources.marketplace import Marketplace

_BASE_MATCH_KEYS = ("order_month", "size_tier", "review_tier")
MATCHING_SPECS = {
    "month, size, reviews": _BASE_MATCH_KEYS,
    "month, size, reviews, category": (*_BASE_MATCH_KEYS, "primary_category"),
    "month, size, reviews, category, state": (
        *_BASE_MATCH_KEYS,
        "primary_category",
        "seller_state",
    ),
}

# Treatment intensity (share of late orders). Dividing by it gives the effect per late order.
TREATMENT_DOSE = "late_share"
FOLLOW_UP_MONTHS = 2


def _lag_sql(metric: str, offset: int = 1) -> str:
    return f"lag({metric}, {offset}) {SELLER_HISTORY_WINDOW}"


def _delta_sql(metric: str) -> str:
    return f"{metric} - {_lag_sql(metric)}"


def _pre_treatment_value_sql(metric: str) -> str:
    """Build SQL for the seller's last non-null ``metric`` whose follow-up ended before this month."""
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {FOLLOW_UP_MONTHS + 1} PRECEDING"
    return f"last({metric}, true) OVER (PARTITION BY seller_id ORDER BY {MONTH_NUMBER} {frame})"


OUTCOMES = {
    TREATMENT_DOSE: "1 - on_time_rate",
    "review_score": _delta_sql("avg_review_score"),
    "bad_review_rate": _delta_sql(
        "if(avg_review_score IS NULL, NULL, bad_review_rate)"
    ),
    "buyer_return_rate": f"buyer_return_rate - {_pre_treatment_value_sql('buyer_return_rate')}",
    "placebo_review_score": (
        f"CASE WHEN {_lag_sql('on_time_rate', 2)} = 1"
        f" THEN {_lag_sql('avg_review_score')} - {_lag_sql('avg_review_score', 2)} END"
    ),
}


def run_lateness_study(marketplace: Marketplace) -> DataFrame:
    """Run the study and return one row per matching specification and outcome."""
    sales_df = materialize(build_sales(marketplace))
    panel_df = summarize_months(sales_df).join(
        compute_buyer_return_rates(sales_df), list(PANEL_KEY), "left"
    )
    return estimate_lateness_effects(
        with_seller_location(panel_df, marketplace.sellers)
    )


def compute_buyer_return_rates(sales_df: DataFrame) -> DataFrame:
    """Compute the share of each seller-month's buyers who repurchase within the follow-up window.

    Months whose window extends past the end of the data are excluded. ``sales_df`` is scanned twice.
    """
    seller_buyer_key = ["seller_id", "customer_unique_id"]
    [[latest_month]] = sales_df.agg(F.max("order_month")).collect()
    next_order_month = f"lead(order_month) {over(seller_buyer_key, ['order_month'])}"
    return (
        sales_df.filter("customer_unique_id IS NOT NULL")
        .select(*seller_buyer_key, "order_month")
        .distinct()
        .withColumn("watched_until", add_months("order_month", FOLLOW_UP_MONTHS))
        .selectExpr(
            "*",
            *fields(returns=f"coalesce({next_order_month} <= watched_until, false)"),
        )
        .filter(col("watched_until") <= latest_month)
        .groupBy(*PANEL_KEY)
        .agg(*measures(buyer_return_rate="avg(int(returns))"))
    )


def estimate_lateness_effects(panel_df: DataFrame) -> DataFrame:
    """Estimate treatment effects from a monthly panel that includes ``buyer_return_rate``."""
    candidates_df = panel_df.selectExpr(
        *PANEL_KEY,
        "primary_category",
        "seller_state",
        *fields(
            was_punctual=f"{_lag_sql('on_time_rate')} = 1",
            # A delivery without a promised date is not on time, but it is not known to be late.
            turned_late="CASE WHEN on_time_rate = 1 THEN false"
            " WHEN on_time_rate < 1 AND avg_late_days > 0 THEN true END",
            size_tier=f"floor(log2({_lag_sql('order_count')}))",
            review_tier=f"floor({_lag_sql('avg_review_score')})",
            **{f"_{name}": sql for name, sql in OUTCOMES.items()},
        ),
    )
    cohort_df = materialize(
        candidates_df.filter("was_punctual AND turned_late IS NOT NULL")
    )

    strata_sql = ", ".join(
        f"{literal(name)}, to_json(struct({', '.join(columns)}))"
        for name, columns in MATCHING_SPECS.items()
    )
    unpivoted_df = cohort_df.selectExpr(
        "*", f"stack({len(MATCHING_SPECS)}, {strata_sql}) AS (matched_on, stratum)"
    ).selectExpr(
        "*", stacked({name: f"_{name}" for name in OUTCOMES}, "outcome", "value")
    )
    effects_df = estimate_matched_effects(
        unpivoted_df,
        ["matched_on", "outcome"],
        "stratum",
        "turned_late",
        "value",
        unit="seller_id",
    )
    dose_sql = f"max(if(outcome = {literal(TREATMENT_DOSE)}, effect, NULL)) {over(['matched_on'])}"
    return effects_df.selectExpr(
        "*", *fields(effect_per_late_order=f"try_divide(effect, {dose_sql})")
    )
