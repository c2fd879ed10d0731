"""Health band transitions and recovery metrics across each seller's active months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, measures, money_sum, over
from stallwatch.plans.panel import SELLER_HISTORY_WINDOW
from stallwatch.reports.cohorts import IS_FLAGGED

# Metrics expected to recover after an intervention, keyed by output column prefix.
RECOVERY_SIGNALS = {
    "health": "health_score",
    "review": "avg_review_score",
    "repeat": "repeat_order_rate",
    "momentum": "gmv_momentum",
}


def count_band_transitions(scored: DataFrame) -> DataFrame:
    """Count health band transitions by drop driver, including same-band transitions."""
    return (
        scored.selectExpr(
            "*",
            *fields(
                from_band=f"lag(health_band) {SELLER_HISTORY_WINDOW}",
                to_band="health_band",
            ),
        )
        .filter("from_band IS NOT NULL")
        .groupBy("from_band", "to_band", "health_drop_driver")
        .agg(
            *measures(
                moves="count(*)",
                sellers="count(DISTINCT seller_id)",
                gmv=money_sum("gmv"),
            )
        )
        .selectExpr("*", *fields(share=f"moves / sum(moves) {over(['from_band'])}"))
    )


def track_recovery(seller_months: DataFrame, max_horizon: int = 3) -> DataFrame:
    """Compare metrics in a seller's flagged month with 1 to ``max_horizon`` active months later.

    Each before/after pair of means covers the same rows: those where the metric is non-null in
    both months.
    """
    signals_struct = f"struct({', '.join(RECOVERY_SIGNALS.values())})"
    lead_exprs = ", ".join(
        f"lead({signals_struct}, {h + 1}) {SELLER_HISTORY_WINDOW}"
        for h in range(max_horizon)
    )
    agg_exprs = {}
    for name, column in RECOVERY_SIGNALS.items():
        both_not_null = f"{column} IS NOT NULL AND later.{column} IS NOT NULL"
        agg_exprs[f"{name}_before"] = f"avg({column}) FILTER (WHERE {both_not_null})"
        agg_exprs[f"{name}_after"] = (
            f"avg(later.{column}) FILTER (WHERE {both_not_null})"
        )
    return (
        seller_months.selectExpr("*", *fields(follow_ups=f"array({lead_exprs})"))
        .filter(IS_FLAGGED)
        .selectExpr("*", "posexplode(follow_ups) AS (step, later)")
        .selectExpr("*", *fields(horizon="step + 1"))
        .groupBy("intervention_priority", "dominant_issue", "horizon")
        .agg(*measures(flagged="count(*)", followed="count(later)", **agg_exprs))
    )
