"""Survival analysis of time to repurchase, by the outcome of a buyer's first order with a seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from stallwatch.cluster.workspace import materialize, materialize_with_metrics
from stallwatch.functions import (
    SECONDS_PER_DAY,
    fields,
    first_match,
    literal,
    measures,
    over,
    seconds_between,
)
from stallwatch.operators.joins import skew_aware_lookup_join

_BUYER_SELLER_KEY = ("customer_unique_id", "seller_id")
_EXPERIENCE_COLUMNS = ("delivery", "review")
_DELIVERY_CONDITIONS = {
    "on_time": "on_time_delivery = 1",
    "late": "on_time_delivery = 0",
}
_REVIEW_CONDITIONS = {
    "good": "good_review = 1",
    "bad": "bad_review = 1",
    "none": "review_score IS NULL",
}


def estimate_return_curves(sales_df: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier cumulative return probability by day, per first delivery and review.

    Buyers who have not returned by the end of the data are right-censored, so recent buyers do not
    bias the curves downward. Orders placed in the same second count as one visit.
    """
    day_window = Window.partitionBy(*_EXPERIENCE_COLUMNS).orderBy("day")
    at_risk = f"sum(returned + censored) {over(_EXPERIENCE_COLUMNS, ['day DESC'])}"
    return (
        _compute_time_to_return(sales_df)
        .groupBy(*_EXPERIENCE_COLUMNS, "day")
        .agg(
            *measures(
                returned="count(came_back)", censored="count_if(came_back IS NULL)"
            )
        )
        .selectExpr(
            *_EXPERIENCE_COLUMNS,
            "day",
            *fields(at_risk=at_risk),
            "returned",
            "censored",
        )
        .withColumn(
            "return_probability",
            1 - product(expr("1 - returned / at_risk")).over(day_window),
        )
    )


def _compute_time_to_return(sales_df: DataFrame) -> DataFrame:
    """Compute the time to repurchase for each buyer-seller pair with a non-null buyer ID.

    ``came_back`` is the timestamp of the first repurchase, or null if censored. ``day`` is the number
    of days from the first purchase to the repurchase or censoring.
    """
    purchases_df, metrics = materialize_with_metrics(
        sales_df.selectExpr(
            *_BUYER_SELLER_KEY,
            "order_id",
            *fields(
                bought="order_purchase_timestamp",
                delivery=first_match(_DELIVERY_CONDITIONS, "undelivered"),
                review=first_match(_REVIEW_CONDITIONS, "neutral"),
            ),
        ),
        end="string(max(bought))",
    )
    identified_df = purchases_df.filter("customer_unique_id IS NOT NULL")
    first_order_sql = "min(struct(bought AS began, order_id, delivery, review))"
    pairs_df = materialize(
        identified_df.groupBy(*_BUYER_SELLER_KEY)
        .agg(*measures(first=first_order_sql, latest="max(bought)"))
        .select(
            *_BUYER_SELLER_KEY,
            "first.began",
            "first.delivery",
            "first.review",
            "latest",
        )
    )
    repurchases_df = (
        skew_aware_lookup_join(
            identified_df.select(*_BUYER_SELLER_KEY, "bought"),
            pairs_df.filter("latest > began"),
            _BUYER_SELLER_KEY,
        )
        .filter("bought > began")
        .groupBy(*_BUYER_SELLER_KEY)
        .agg(*measures(came_back="min(bought)"))
    )
    end_time_sql = (
        f"coalesce(came_back, CAST({literal(metrics['end'])} AS TIMESTAMP_NTZ))"
    )
    duration_sql = (
        f"int(ceil({seconds_between('began', end_time_sql)} / {SECONDS_PER_DAY}))"
    )
    return pairs_df.join(repurchases_df, list(_BUYER_SELLER_KEY), "left").selectExpr(
        "*", *fields(day=duration_sql)
    )
