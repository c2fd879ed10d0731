"""Order-level transformations: timestamps, delivery measures, reviews and buyer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import (
    SECONDS_PER_DAY,
    clip,
    fields,
    measures,
    month_start,
    month_text,
    parse_timestamp,
    seconds_between,
)
from stallwatch.operators.joins import skew_aware_lookup_join
from stallwatch.policy import (
    MAX_BAD_REVIEW_SCORE,
    DELAY_LIMITS,
    MIN_GOOD_REVIEW_SCORE,
    REVIEW_SCALE,
)
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import ORDER_TIMESTAMP_COLUMNS

DELIVERY_MEASURES = (
    "is_delivered",
    "delivery_days",
    "delay_days",
    "delay_days_clipped",
    "late_days",
    "on_time_delivery",
)

# The unclipped review score, with NaN treated as null.
RAW_REVIEW_SCORE = "nanvl(review_score, NULL)"


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse the five timestamp columns from strings and add the purchase month.

    Invalid timestamps become null and are counted in ``unparsed_times``.
    """
    non_null_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in ORDER_TIMESTAMP_COLUMNS
    )
    base_cols = ("order_id", "customer_id", "order_status")
    return orders.selectExpr(
        *base_cols,
        *fields(
            _texts=non_null_count,
            **{column: parse_timestamp(column) for column in ORDER_TIMESTAMP_COLUMNS},
        ),
    ).selectExpr(
        *base_cols,
        *ORDER_TIMESTAMP_COLUMNS,
        *fields(
            order_month=month_start("order_purchase_timestamp"),
            order_month_str=month_text("order_month"),
            unparsed_times=f"_texts - ({non_null_count})",
        ),
    )


def with_delivery_measures(orders: DataFrame) -> DataFrame:
    """Parse raw orders and add delivery flags, delivery duration and delay.

    Durations ignore the order status. ``late_days`` is derived from the unclipped delay. The
    estimated delivery time is midnight at the start of the estimated day, so a delivery at noon on
    that day is late. Durations are also provided in whole seconds so that they sum exactly.
    """
    delivered_col = "order_delivered_customer_date"
    return parse_orders(orders).selectExpr(
        "*",
        *fields(
            is_delivered=f"order_status <=> 'delivered' AND {delivered_col} IS NOT NULL",
            delivery_seconds=seconds_between("order_purchase_timestamp", delivered_col),
            delay_seconds=seconds_between(
                "order_estimated_delivery_date", delivered_col
            ),
            delivery_days=f"delivery_seconds / {SECONDS_PER_DAY}",
            delay_days=f"delay_seconds / {SECONDS_PER_DAY}",
            delay_days_clipped=clip("delay_days", *DELAY_LIMITS),
            late_days=clip("delay_days", 0),
            on_time_delivery="CASE WHEN is_delivered THEN if(delay_seconds <= 0, 1D, 0D) END",
        ),
    )


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders of any status that have a valid purchase timestamp, with delivery measures."""
    return with_delivery_measures(orders).filter("order_purchase_timestamp IS NOT NULL")


def roll_up_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per order, with mean score, review count and good/bad flags."""
    return with_review_flags(
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *measures(
                mean_score=f"avg({RAW_REVIEW_SCORE})",
                review_count="count(DISTINCT review_id)",
            )
        )
    )


def with_review_flags(orders: DataFrame) -> DataFrame:
    """Replace ``mean_score`` with ``review_score``, ``good_review`` and ``bad_review``.

    Scores are averaged before clipping and flagging, so an order rated 3 and 4 gets neither flag.
    """
    return orders.selectExpr(
        "* EXCEPT (mean_score)",
        *fields(
            review_score=clip("mean_score", *REVIEW_SCALE),
            good_review=f"double(review_score >= {MIN_GOOD_REVIEW_SCORE})",
            bad_review=f"double(review_score <= {MAX_BAD_REVIEW_SCORE})",
        ),
    )


def with_buyers(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Left join accounts to add the buyer's unique ID and state, which are null if unmatched."""
    buyers = market.accounts.select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    return skew_aware_lookup_join(
        orders, buyers, "customer_id", "left", keys_like=market.order_keys
    )
