"""The denormalized table behind every dashboard view, and the per-seller lists derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, literal, over
from stallwatch.plans.snapshot import get_latest_rows, with_playbook
from stallwatch.policy import PLAYBOOK, Playbook

INTERVENTION_COLUMNS = {
    "seller_id": "string",
    "seller_state": "string",
    "seller_city": "string",
    "segment": "string",
    "health_score": "double",
    "health_band": "string",
    "dominant_issue": "string",
    "recommended_action": "string",
    "intervention_priority": "string",
    "lifetime_gmv": "double",
    "lifetime_orders": "bigint",
}

# Columns shown on a seller's dashboard card.
CARD_COLUMNS = (
    "seller_id",
    "seller_state",
    "primary_category",
    "segment",
    "health_score",
    "health_band",
    "fulfillment_score",
    "satisfaction_score",
    "retention_score",
    "growth_score",
    "dominant_issue",
    "intervention_priority",
    "recommended_action",
    "gmv",
    "order_count",
    "lifetime_gmv",
    "lifetime_orders",
)

# Seller-month columns that dashboard views can filter on.
FILTER_COLUMNS = ("order_month_str", "seller_state", "primary_category")


def attach_segments(
    scored: DataFrame, segments: DataFrame, playbook: Playbook = PLAYBOOK
) -> DataFrame:
    """Join each seller's current segment, recommendation and lifetime totals to all their months.

    Each row also gets the recommended action and priority as of that month.
    """
    current_segments = segments.selectExpr(
        "seller_id",
        "cluster_id",
        "segment",
        *fields(
            latest_recommended_action="recommended_action",
            latest_intervention_priority="intervention_priority",
        ),
        "active_months",
        "lifetime_gmv",
        "lifetime_orders",
    )
    return with_playbook(scored.join(current_segments, "seller_id", "left"), playbook)


def list_interventions(segments: DataFrame) -> DataFrame:
    """Select each seller's profile, health and recommended intervention."""
    return segments.select(*INTERVENTION_COLUMNS)


def build_cards(dashboard: DataFrame) -> DataFrame:
    """Build one summary card per seller from their latest month in the dashboard table."""
    return get_latest_rows(dashboard, "order_month_str").select(*CARD_COLUMNS)


def list_filter_values(panel: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each filter, numbered in code point order.

    Values are deduplicated first, so the sort only covers distinct months, states and categories.
    """
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in FILTER_COLUMNS)
    return (
        panel.selectExpr(
            f"stack({len(FILTER_COLUMNS)}, {stack_args}) AS (filter_name, filter_value)"
        )
        .dropna()
        .distinct()
        .selectExpr(
            "*", f"row_number() {over(['filter_name'], ['filter_value'])} AS position"
        )
    )
