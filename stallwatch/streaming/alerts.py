"""Alerts for orders that were delivered late and received a bad review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.plans.facts import SALE_KEY
from stallwatch.plans.orders import RAW_REVIEW_SCORE, with_delivery_measures
from stallwatch.policy import MAX_BAD_REVIEW_SCORE
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.versioned import VersionedTable
from stallwatch.streaming.runtime import Destination, LiveTable
from stallwatch.streaming.sellers import explode_by_seller


def alert_late_bad_reviews(
    orders: DataFrame, reviews: DataFrame, market: Marketplace, destination: Destination
) -> LiveTable:
    """Append one alert per order and seller once both a late delivery and a bad review arrive.

    The two events can arrive in either order, with any delay. State holds only late orders and the
    first bad review of each order, so later reviews neither duplicate nor retract an alert.
    """
    alerts_table = VersionedTable(orders.sparkSession, destination.path())
    late_orders = with_delivery_measures(orders).filter(
        "is_delivered AND late_days > 0"
    )
    is_bad_review = f"{RAW_REVIEW_SCORE} <= {MAX_BAD_REVIEW_SCORE}"
    bad_review_orders = reviews.filter(is_bad_review).select("order_id").distinct()
    flagged_orders = late_orders.select("order_id", "order_month", "late_days").join(
        bad_review_orders, "order_id"
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_alerts = explode_by_seller(batch_df, market).select(
            *SALE_KEY, "order_month", "late_days"
        )
        alerts_table.upsert(new_alerts, batch_id)

    return LiveTable(
        destination.for_each_batch(flagged_orders, append_alerts, mode="append"),
        alerts_table.read,
    )
