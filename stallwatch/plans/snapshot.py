"""Latest snapshot of each seller, with lifetime totals and recommended actions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, first_match, literal, lookup, money_sum, over
from stallwatch.policy import HIGH, LOW, MEDIUM, PLAYBOOK, Playbook

# A seller-month's recommendation and the inputs it is derived from.
RECOMMENDATION_COLUMNS = (
    "seller_id",
    "order_month",
    "health_score",
    "health_score_delta",
    "dominant_issue",
    "recommended_action",
    "intervention_priority",
)

# There is one row per active month, so window partitions stay small regardless of sales volume.
_SELLER_LIFETIME_WINDOW = over(["seller_id"])


def build_latest_snapshot(scored_df: DataFrame) -> DataFrame:
    """Return each seller's latest scored month, regardless of its age, with lifetime totals."""
    return get_latest_rows(with_lifetime_totals(scored_df))


def get_latest_rows(monthly_df: DataFrame, month_col: str = "order_month") -> DataFrame:
    """Return the latest row for each seller, by ``month_col``."""
    windowed_df = monthly_df.selectExpr(
        "*", *fields(_last=f"max({month_col}) {_SELLER_LIFETIME_WINDOW}")
    )
    return windowed_df.filter(f"{month_col} = _last").drop("_last")


def with_lifetime_totals(scored_df: DataFrame) -> DataFrame:
    """Add each seller's lifetime totals and averages to all of their monthly rows."""
    return scored_df.selectExpr(
        "*",
        *fields(
            active_months=f"count(*) {_SELLER_LIFETIME_WINDOW}",
            lifetime_gmv=money_sum("gmv", _SELLER_LIFETIME_WINDOW),
            lifetime_orders=f"sum(order_count) {_SELLER_LIFETIME_WINDOW}",
            avg_health_score=f"avg(health_score) {_SELLER_LIFETIME_WINDOW}",
        ),
    ).selectExpr(
        "*",
        *fields(
            avg_monthly_gmv="lifetime_gmv / active_months",
            lifetime_gmv_log="log1p(lifetime_gmv)",
        ),
    )


def with_playbook(scored_df: DataFrame, playbook: Playbook = PLAYBOOK) -> DataFrame:
    """Add ``recommended_action`` and ``intervention_priority`` to scored rows.

    The two are independent: a seller who fell from 100 to 80 is urgent and still thriving.
    """
    issue_action_sql = lookup(
        "dominant_issue", playbook.actions, playbook.default_action
    )
    is_thriving = f"health_score >= {playbook.thriving_from}"

    def priority_condition(score_threshold: float, drop_threshold: float) -> str:
        return f"health_score < {score_threshold} OR health_score_delta <= {-drop_threshold}"

    priority_rules = {
        HIGH: priority_condition(playbook.high_below, playbook.high_drop),
        MEDIUM: priority_condition(playbook.medium_below, playbook.medium_drop),
    }
    return scored_df.selectExpr(
        "*",
        *fields(
            recommended_action=f"if({is_thriving}, {literal(playbook.thriving_action)}, {issue_action_sql})",
            intervention_priority=first_match(priority_rules, LOW),
        ),
    )
