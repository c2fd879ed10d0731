"""Assign flagged sellers to treatment and control arms for a randomised trial of the playbook."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize_with_metrics
from stallwatch.functions import fields, literal
from stallwatch.operators.ordering import with_row_number
from stallwatch.plans.panel import MONTH_NUMBER
from stallwatch.reports.cohorts import IS_FLAGGED

RECENT_MONTHS = 3
_STRATUM_COLUMNS = ("intervention_priority", "recommended_action")
_TRIAL_COLUMNS = (
    "seller_id",
    "order_month",
    *_STRATUM_COLUMNS,
    "health_score",
    "lifetime_gmv",
)


def assign_trial_arms(
    recommendations_df: DataFrame, path: str, seed: int = 42
) -> DataFrame:
    """Pair recently active flagged sellers, randomise ``arm`` within pairs, and write the result.

    ``recommendations_df`` holds each seller's latest month and recommendation. Sellers are
    stratified by priority and action, then paired in descending order of lifetime GMV. Arms come
    from a hash of the seed and the pair, so the assignment is deterministic. An existing assignment
    at ``path`` is never overwritten.
    """
    sellers_df, metrics = materialize_with_metrics(
        recommendations_df.select(*_TRIAL_COLUMNS), newest=f"max({MONTH_NUMBER})"
    )
    is_recent = f"{MONTH_NUMBER} + {RECENT_MONTHS} > {literal(metrics['newest'])}"
    eligible_df = sellers_df.filter(is_recent).filter(IS_FLAGGED)
    keyed_df = eligible_df.selectExpr(
        "*", *fields(smallness="-CAST(lifetime_gmv AS DECIMAL(28, 2))")
    )
    random_bit = (
        f"getbit(xxhash64({seed}L, {', '.join(_STRATUM_COLUMNS)}, pair_number), 0)"
    )
    assignments_df = with_row_number(
        keyed_df, "place", _STRATUM_COLUMNS, ["smallness", "seller_id"]
    ).selectExpr(
        *_TRIAL_COLUMNS,
        *fields(
            pair_number="(place + 1) DIV 2",
            arm=f"if({random_bit} = place % 2, 'treatment', 'control')",
        ),
    )
    assignments_df.write.parquet(path)
    return recommendations_df.sparkSession.read.schema(assignments_df.schema).parquet(
        path
    )
