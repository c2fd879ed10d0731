"""Test business rules against hand-calculated expected values."""

import math

import pytest

from stallwatch.exploration.queries import item_weighted_monthly, lifetime_repeat_rate
from stallwatch.plans.orders import with_delivery_measures, roll_up_reviews
from stallwatch.plans.queries import seller_month_metrics
from stallwatch.quality.queries import dropped_order_lines
from stallwatch.sources.marketplace import Marketplace
from tests import marketplaces
from tests.marketplaces import make_order, make_review

# Row order: seller A in January, seller A in March, seller B in January.
EXPECTED_PANEL = {
    "order_month_str": ["2018-01", "2018-03", "2018-01"],
    "seller_city": ["Lakeside", "Lakeside", "Unknown"],
    "primary_category": ["livros", "Unknown", "Unknown"],
    "gmv": [99, 199, 10],
    "order_count": [2, 1, 1],
    "unique_customers": [1, 1, 1],
    "item_count": [3, 1, 1],
    "delivered_rate": [1, 0, 1],
    "on_time_rate": [0.5, None, 1],
    "avg_delivery_days": [8.75, None, 5],
    "avg_delay_days": [-0.75, 0, -4],
    "avg_late_days": [1.25, 0, 0],
    "avg_review_score": [3.25, None, 4.5],
    "good_review_rate": [0.5, 0, 1],
    "bad_review_rate": [0.5, 0, 0],
    "repeat_order_rate": [0.5, 0, 0],
    "merchant_age_months": [1, 2, 1],
    "gmv_momentum": [0, math.log(2), 0],
    "order_momentum": [0, math.log(2 / 3), 0],
}


def test_monthly_panel(spark, worked_dir):
    rows = sorted(seller_month_metrics(spark, worked_dir).collect())
    for column, expected in EXPECTED_PANEL.items():
        assert [row[column] for row in rows] == pytest.approx(expected), column


def test_item_weighted_gmv_double_counts_order_with_two_reviews(spark, worked_dir):
    assert min(item_weighted_monthly(spark, worked_dir).collect())[:3] == (
        "A",
        "2018-01",
        159,
    )


def test_lifetime_repeat_rate_counts_first_and_undated_orders(spark, worked_dir):
    rows = sorted(lifetime_repeat_rate(spark, worked_dir).collect())
    assert rows == [("A", 3, 2, 2 / 3), ("B", 2, 0, 0)]


def test_order_line_with_invalid_purchase_time_is_quarantined(
    spark, worked_dir, tmp_path
):
    dropped_order_lines(spark, worked_dir, str(tmp_path))
    [row] = spark.read.parquet(str(tmp_path / "dropped_order_lines")).collect()
    assert row == ("o4", 1, "p1", "B", 5, "no_purchase_time", "garbage")


def test_late_delivery_edge_cases(spark, tmp_path):
    purchased_at = "2020-01-01 00:00:00"
    due_at = "2020-01-10 00:00:00"
    orders = [
        make_order("on the dot", "c", purchased_at, due_at, due_at),
        make_order("noon", "c", purchased_at, "2020-01-10 12:00:00", due_at),
        make_order("months", "c", purchased_at, "2020-04-09 00:00:00", due_at),
        make_order(
            "cancelled", "c", purchased_at, "2020-01-12 00:00:00", due_at, "canceled"
        ),
        make_order("no promise", "c", purchased_at, due_at, None),
    ]
    data_dir = marketplaces.write({"market_orders": orders}, tmp_path)
    market = Marketplace.from_parquet(spark, data_dir)
    assert {
        row.order_id: (row.on_time_delivery, row.late_days, row.delay_days_clipped)
        for row in with_delivery_measures(market.orders).collect()
    } == {
        "on the dot": (1, 0, 0),
        "noon": (0, 0.5, 0.5),
        "months": (0, 90, 60),
        "cancelled": (None, 2, 2),
        "no promise": (0, None, None),
    }


def test_review_scores_are_averaged_before_clipping_and_flagging(spark, tmp_path):
    order_scores = {
        "middling": [3, 4],
        "off scale": [10, 0],
        "unscored": [None, float("nan")],
    }
    reviews = [
        make_review(order_id, score)
        for order_id, scores in order_scores.items()
        for score in scores
    ]
    data_dir = marketplaces.write({"order_reviews": reviews}, tmp_path)
    market = Marketplace.from_parquet(spark, data_dir)
    assert {
        row.order_id: (row.review_score, row.good_review, row.bad_review)
        for row in roll_up_reviews(market.reviews).collect()
    } == {
        "middling": (3.5, 0, 0),
        "off scale": (5, 1, 0),
        "unscored": (None, None, None),
    }
