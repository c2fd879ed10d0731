"""The exploratory score: a weighted sum of four z-scores, neither ranked nor bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stallwatch.cluster.workspace import materialize
from stallwatch.exploration.items import summarize_item_months
from stallwatch.exploration.loyalty import compute_repeat_rate
from stallwatch.functions import fields, tie_key, weighted_sum
from stallwatch.operators.ordering import top_k
from stallwatch.operators.scaling import fit_scalers
from stallwatch.sources.marketplace import Marketplace

# Weight of each standardized metric. A longer delay lowers the score.
WEIGHTS = {"avg_delay": 0.2, "avg_review": 0.3, "good_review_rate": 0.4, "gmv": 0.1}
LOWER_IS_BETTER = frozenset({"avg_delay"})


def score_exploratory_months(market: Marketplace) -> DataFrame:
    """Return item-weighted seller-months with the seller's lifetime repeat rate and the score."""
    repeat_rates = compute_repeat_rate(market).select("seller_id", "repeat_rate")
    return with_exploratory_score(
        summarize_item_months(market).join(repeat_rates, "seller_id", "left")
    )


def with_exploratory_score(seller_months: DataFrame) -> DataFrame:
    """Materialize the seller-months, then add a ``_scaled`` column per metric and ``health_score``.

    Missing values are not imputed, so the score is null if any metric is null.
    """
    materialized_df = materialize(seller_months)
    scaled_exprs = {
        f"{name}_scaled": scaler.z_score(name, flip=name in LOWER_IS_BETTER)
        for name, scaler in fit_scalers(
            materialized_df, list(WEIGHTS), impute=False
        ).items()
    }
    score_expr = weighted_sum(
        {f"{name}_scaled": weight for name, weight in WEIGHTS.items()}
    )
    return materialized_df.selectExpr(
        "*", *fields(**scaled_exprs, health_score=score_expr)
    )


def find_top_and_bottom_months(scores: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` seller-months. Null scores sort last in both rankings."""
    exploded_df = scores.withColumn("side", expr("explode(array('top', 'bottom'))"))
    sort_expr = f"if(side = 'top', -1, 1) * {tie_key('health_score')} NULLS LAST"
    key_cols = ["seller_id", "order_month_str"]
    return top_k(exploded_df, "position", ["side"], [sort_expr, *key_cols], k).select(
        "side",
        "position",
        *key_cols,
        "health_score",
        "gmv",
        "avg_delay",
        "avg_review",
        "good_review_rate",
        "order_count",
    )
