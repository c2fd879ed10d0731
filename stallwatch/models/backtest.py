"""Backtest how well the point-in-time health score predicts seller churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from stallwatch.cluster.workspace import materialize_with_metrics
from stallwatch.functions import fields, literal, measures, money_sum, over
from stallwatch.plans.panel import MONTH_NUMBER, PANEL_KEY
from stallwatch.plans.point_in_time import score_point_in_time
from stallwatch.policy import SCORECARD, Scorecard

ALL_BANDS = "All"
_GROUP_KEYS = ("order_month", "health_band")
# Scores are percentiles, so equal-width buckets split a month's sellers about evenly.
_BUCKETS_PER_POINT = 50


def backtest_health(
    panel: DataFrame, follow_up_months: int = 3, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Compute lapse rate and GMV retention after each month, per health band and overall.

    A seller has lapsed if they have no sales in the follow-up window. ``auc`` is the probability
    that a lapsed seller scored lower than a retained one. The latest month may be incomplete, so
    months whose follow-up window would include it are excluded.
    """
    panel_df, metrics = materialize_with_metrics(panel, newest=f"max({MONTH_NUMBER})")
    follow_up_window = (
        f"OVER (PARTITION BY seller_id ORDER BY {MONTH_NUMBER}"
        f" RANGE BETWEEN 1 FOLLOWING AND {follow_up_months} FOLLOWING)"
    )
    outcomes_df = panel_df.selectExpr(
        *PANEL_KEY,
        "gmv",
        *fields(
            sellers="1",
            lapsed=f"int(count(*) {follow_up_window} = 0)",
            next_gmv=money_sum("gmv", follow_up_window),
        ),
    ).filter(f"{MONTH_NUMBER} + {follow_up_months} < {literal(metrics['newest'])}")
    scored_df = (
        score_point_in_time(panel_df, scorecard)
        .join(outcomes_df, list(PANEL_KEY))
        .withColumn("health_band", explode(array("health_band", lit(ALL_BANDS))))
    )
    return _aggregate_with_concordance(scored_df).selectExpr(
        *_GROUP_KEYS,
        "sellers",
        "lapsed",
        *fields(lapse_rate="lapsed / sellers"),
        "gmv",
        "next_gmv",
        *fields(
            gmv_retention=f"if(gmv > 0, next_gmv / ({follow_up_months} * gmv), NULL)",
            auc="try_divide(concordant, double(lapsed) * (sellers - lapsed))",
        ),
    )


def _aggregate_with_concordance(df: DataFrame) -> DataFrame:
    """Compute each group's totals and concordant pairs (lapsed scored lower; ties count half).

    Rows are aggregated by score, then by score bucket, then by group. Each stage counts the pairs
    across the subgroups it merges, which avoids materializing pairs or sorting an entire group.
    """
    sum_exprs = {name: f"sum({name})" for name in ("sellers", "lapsed")}
    sum_exprs |= {name: money_sum(name) for name in ("gmv", "next_gmv")}
    group_cols = [*_GROUP_KEYS, "slice", "health_score"]
    agg_df = (
        df.selectExpr("*", *fields(slice=f"floor(health_score * {_BUCKETS_PER_POINT})"))
        .groupBy(*group_cols)
        .agg(
            *measures(
                concordant="0.5D * sum(lapsed) * sum(sellers - lapsed)", **sum_exprs
            )
        )
    )
    while len(group_cols) > len(_GROUP_KEYS):
        *group_cols, order_col = group_cols
        lapsed_below = f"sum(lapsed) {over(group_cols, [order_col])} - lapsed"
        agg_df = (
            agg_df.selectExpr(
                "*", *fields(across=f"double(sellers - lapsed) * ({lapsed_below})")
            )
            .groupBy(*group_cols)
            .agg(*measures(concordant="sum(concordant + across)", **sum_exprs))
        )
    return agg_df
