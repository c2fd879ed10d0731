"""Test the matching estimator on hand-computed cases and a panel with a known effect and confounder."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.models.lateness import (
    MATCHING_SPECS,
    OUTCOMES,
    compute_buyer_return_rates,
    estimate_lateness_effects,
)
from stallwatch.models.queries import late_delivery_quasi_experiment
from stallwatch.operators.matching import estimate_matched_effects
from tests import marketplaces


def test_effect_matches_hand_computed_values(spark):
    outcomes = {
        ("a", True): [5, 7, None],
        ("a", False): [1, 3],
        ("b", True): [11],
        ("b", False): [10],
        ("treated only", True): [100],
        ("controls only", False): [0],
    }
    rows = [(*key, value) for key, values in outcomes.items() for value in values]
    df = create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id int, cell string, late boolean, y double",
    )
    [row] = estimate_matched_effects(df, [], "cell", "late", "y", unit="id").collect()
    assert (row.treated, row.controls, row.matched_treated, row.matched_controls) == (
        4,
        4,
        3,
        3,
    )
    assert row.naive_difference == pytest.approx(123 / 4 - 14 / 4)
    assert row.effect == pytest.approx((3 + 5 + 1) / 3)
    assert row.std_error == pytest.approx(np.linalg.norm([0, 2, -2, 1, -1]) / 3)


def test_matching_removes_seasonal_confounding(spark):
    rng = np.random.default_rng(5)
    sellers, months = (axis.ravel() for axis in np.indices((1500, 8)))
    is_peak = months % 3 == 2
    is_late = rng.random(len(months)) < np.where(is_peak, 0.5, 0.08)
    quality = rng.normal(4.5, 0.1, 1500)[sellers]
    panel = pd.DataFrame(
        {
            "seller_id": sellers,
            "order_month": [date(2020, month + 1, 1) for month in months],
            "on_time_rate": 1 - 0.5 * is_late,
            "avg_late_days": 2.0 * is_late,
            "avg_review_score": quality
            - 0.6 * is_late
            - is_peak
            + rng.normal(0, 0.1, len(months)),
            "buyer_return_rate": 0.3 - 0.1 * is_late + rng.normal(0, 0.02, len(months)),
        }
    ).assign(
        primary_category="toys", seller_state="LK", order_count=2, bad_review_rate=0.0
    )

    rows = estimate_lateness_effects(spark.createDataFrame(panel)).collect()

    for spec in MATCHING_SPECS:
        effects = {row.outcome: row for row in rows if row.matched_on == spec}
        reviews = effects["review_score"]
        placebo = effects["placebo_review_score"]
        assert reviews.naive_difference < -1
        assert reviews.effect == pytest.approx(-0.6, abs=3 * reviews.std_error)
        assert reviews.effect_per_late_order == pytest.approx(-1.2, abs=0.05)
        assert effects["buyer_return_rate"].effect == pytest.approx(-0.1, abs=0.01)
        assert placebo.effect == pytest.approx(brute_force_placebo(panel))


def brute_force_placebo(panel):
    lag = panel.groupby("seller_id").shift
    score_lag1 = lag(1)["avg_review_score"]
    score_lag2 = lag(2)["avg_review_score"]
    previously_on_time = (lag(1)["on_time_rate"] == 1) & (lag(2)["on_time_rate"] == 1)
    cohort = panel.assign(tier=np.floor(score_lag1), value=score_lag1 - score_lag2)[
        previously_on_time
    ]
    differences = []
    for _, stratum in cohort.groupby(["order_month", "tier"]):
        is_late = stratum["on_time_rate"] < 1
        differences += list(
            stratum["value"][is_late] - stratum["value"][~is_late].mean()
        )
    return np.nanmean(differences)


def test_confidence_intervals_have_95_percent_coverage_under_null(spark):
    """Simulate 1,000 zero-effect studies with confounded strata and noise clustered by unit."""
    df = spark.range(0, 600_000, numPartitions=4).selectExpr(
        "id div 600 AS study",
        "id div 3 AS unit",
        "unit % 4 AS cell",
        "pmod(xxhash64(unit, 1), 10) <= cell + 1 AS late",
        "5 * cell + xxhash64(unit, 2) / 4e18 + randn(3) AS y",
    )
    studies = estimate_matched_effects(
        df, ["study"], "cell", "late", "y", "unit"
    ).toPandas()
    assert studies["naive_difference"].mean() > 2
    covers_zero = (studies["ci_low"] < 0) & (studies["ci_high"] > 0)
    assert covers_zero.mean() == pytest.approx(0.95, abs=0.025)


def test_return_rate_counts_later_month_purchases_within_follow_up_window(spark):
    sales = [
        ("u1", 1),
        ("u1", 1),
        ("u1", 3),
        ("u2", 1),
        ("u2", 1),
        (None, 1),
        (None, 3),
        ("u2", 5),
    ]
    df = create_local_dataframe(
        spark,
        [("A", buyer, date(2020, month, 1)) for buyer, month in sales],
        "seller_id string, customer_unique_id string, order_month date",
    )
    assert [
        row.buyer_return_rate
        for row in sorted(compute_buyer_return_rates(df).collect())
    ] == [0.5, 0]


def test_recovers_known_drop_in_buyer_return_rate_from_orders(spark, tmp_path):
    """60% of buyers return two months later, dropping to 30% after a seller is late in June.

    The drop also affects May's buyers, so using May as the baseline would hide the effect.
    """
    orders, order_items, buyers = [], [], {}
    for seller, month, buyer_idx in np.ndindex(8, 9, 10):
        month, is_treated = month + 1, seller < 4
        buyer = f"{seller}-{month}-{buyer_idx}"
        buyers[buyer] = buyer
        will_return = buyer_idx < (3 if is_treated and month + 2 > 6 else 6)
        for order_month in [month, month + 2][: 1 + will_return]:
            delivery_day, order_id = (
                20 if is_treated and order_month == 6 else 5
            ), f"{buyer}-{order_month}"
            timestamps = (
                f"2020-{order_month:02}-{day:02} 00:00:00"
                for day in (1, delivery_day, 10)
            )
            orders.append(marketplaces.make_order(order_id, buyer, *timestamps))
            order_items.append(
                marketplaces.make_order_item(order_id, str(seller), "p", 10)
            )
    tables = {"market_orders": orders, "order_items": order_items}
    input_dir = marketplaces.write(
        tables | {"buyer_accounts": marketplaces.accounts(**buyers)}, tmp_path
    )

    effects = late_delivery_quasi_experiment(spark, input_dir).where(
        "outcome = 'buyer_return_rate'"
    )

    # Each seller-month has 16 buyers: 10 new and 6 returning, who never make a third purchase.
    assert [row.effect for row in effects.collect()] == pytest.approx(
        [-3 / 16] * len(MATCHING_SPECS)
    )


def test_lateness_lowers_review_scores_in_sample_marketplace(spark, model_dir):
    rows = late_delivery_quasi_experiment(spark, model_dir).collect()
    assert len(rows) == len(MATCHING_SPECS) * len(OUTCOMES)
    coarsest_effects = {
        row.outcome: row for row in rows if row.matched_on == next(iter(MATCHING_SPECS))
    }
    assert (
        coarsest_effects["review_score"].ci_high
        < 0
        < coarsest_effects["late_share"].ci_low
    )
