"""Test reports against hand-computed expected values, independently of their SQL definitions."""

from datetime import date, datetime

import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.exploration.queries import repeat_buyer_items
from stallwatch.models.backtest import backtest_health
from stallwatch.models.queries import buyer_return_curves
from stallwatch.models.regressions import rank_categories
from stallwatch.plans.panel import PANEL_COLUMNS
from stallwatch.plans.point_in_time import score_point_in_time
from stallwatch.plans.scores import SCORE_COLUMNS
from stallwatch.policy import SCORECARD
from stallwatch.quality.queries import run_reconciliation
from stallwatch.reports import movement, queries, trends
from tests import marketplaces
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def history(spark):
    """Monthly seller scores: A drops and recovers (no March row); B declines within At-Risk."""
    rows = [
        ("A", 1, 80.0, "Strong", None, "no_decline", "Low", 10.0, 5.0),
        ("A", 2, 20.0, "At-Risk", -60.0, "growth", "High", 20.0, 2.0),
        ("A", 4, 100.0, "Strong", 80.0, "no_decline", "Low", 40.0, 4.0),
        ("B", 1, 24.0, "At-Risk", None, "no_decline", "High", 1.0, None),
        ("B", 2, 14.0, "At-Risk", -10.0, "growth", "High", 2.0, 3.0),
    ]
    schema = (
        "seller_id string, month int, health_score double, health_band string,"
        " health_score_delta double, health_drop_driver string, intervention_priority string,"
        " gmv double, avg_review_score double"
    )
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*",
        "make_date(2020, month, 1) AS order_month",
        "string(month) AS order_month_str",
        "'retention' AS dominant_issue",
        "gmv / 100 AS repeat_order_rate",
        "double(month) AS gmv_momentum",
        *(f"health_score / 2 AS {score}" for score in SCORE_COLUMNS[:-1]),
    )


def make_level_panel(spark, monthly_levels):
    """Build a panel from (seller, month, level) tuples; a higher level improves every metric."""
    rows = [
        (seller_id, date(2020, month, 1), float(level), 10.0)
        for seller_id, month, level in monthly_levels
    ]
    signs = {
        name: "-" if name in SCORECARD.lower_is_better else ""
        for name in SCORECARD.metrics
    }
    df = create_local_dataframe(
        spark, rows, "seller_id string, order_month date, level double, gmv double"
    )
    return df.selectExpr(
        "*", *(f"{sign}level AS {name}" for name, sign in signs.items())
    )


def test_band_mix(history):
    assert sorted(trends.bands_by_month(history).collect()) == [
        ("1", "At-Risk", 1, 0.5),
        ("1", "Strong", 1, 0.5),
        ("2", "At-Risk", 2, 1.0),
        ("4", "Strong", 1, 1.0),
    ]


def test_band_transitions(history):
    assert sorted(movement.count_band_transitions(history).collect()) == [
        ("At-Risk", "At-Risk", "growth", 1, 1, 2.0, 0.5),
        ("At-Risk", "Strong", "no_decline", 1, 1, 40.0, 0.5),
        ("Strong", "At-Risk", "growth", 1, 1, 20.0, 1.0),
    ]


def test_change_decomposition(history):
    assert sorted(trends.drop_drivers_by_month(history).collect()) == [
        ("1", "no_decline", 2, 11.0, *[26.0] * 4, 52.0, None),
        ("2", "growth", 2, 22.0, *[8.5] * 4, 17.0, 35.0),
        ("4", "no_decline", 1, 40.0, *[50.0] * 4, 100.0, None),
    ]


def test_flagged_seller_recovery(history):
    assert_same_rows(
        movement.track_recovery(history).collect(),
        [
            ("High", "retention", 1, 3, 2, 22.0, 57.0, 2.0, 4.0, 0.105, 0.21, 1.5, 3.0),
            ("High", "retention", 2, 3, 0, *[None] * 8),
            ("High", "retention", 3, 3, 0, *[None] * 8),
        ],
    )


def test_reviews_by_lateness(spark, worked_dir):
    assert sorted(queries.reviews_by_lateness(spark, worked_dir).collect()) == [
        (0, 2, 2, 4.5, 1.0, 0.0),
        (3, 1, 1, 2.0, 0.0, 1.0),
    ]


def test_filter_domains(spark, worked_dir):
    assert sorted(queries.filter_domains(spark, worked_dir).collect()) == [
        ("order_month_str", "2018-01", 1),
        ("order_month_str", "2018-03", 2),
        ("primary_category", "Unknown", 1),
        ("primary_category", "livros", 2),
        ("seller_state", "LK", 1),
        ("seller_state", "Unknown", 2),
    ]


def test_run_reconciliation(spark, worked_dir):
    assert sorted(run_reconciliation(spark, worked_dir).collect()) == [
        ("dropped_order_lines", 1, 1, 5.0),
        ("item_review_rows", 9, 2, 383.0),
        ("latest_seller_snapshot", 2, 2, 308.0),
        ("order_items", 6, 2, 313.0),
        ("order_seller_facts", 4, 2, 308.0),
        ("seller_month_scores", 3, 2, 308.0),
    ]


def test_repeat_buyer_items(spark, worked_dir):
    items_df = repeat_buyer_items(spark, worked_dir).select(
        "order_id", "seller_id", "price", "review_score"
    )
    assert sorted(items_df.collect()) == [
        *(
            ("o1", "A", price, review_score)
            for price in (20, 40)
            for review_score in (4, 5)
        ),
        ("o2", "A", 39, 2),
    ]


def test_top_category_groups(spark):
    rows = [("toys", 3), ("toys", 9), ("art", 3), ("Zoo", 4), ("quiet", 2), ("art", 2)]
    panel_df = create_local_dataframe(
        spark, rows, "primary_category string, order_count bigint"
    )
    assert sorted(rank_categories(panel_df, keep=2).collect()) == [
        ("Zoo", 1, 2, "Zoo"),
        ("art", 1, 3, "Other"),
        ("toys", 2, 1, "toys"),
    ]


def test_point_in_time_scores(spark):
    panel_df = make_level_panel(
        spark, [("A", 1, 4), ("B", 1, 4), ("A", 2, 1), ("B", 2, 9), ("A", 3, 4)]
    )
    rows = sorted(score_point_in_time(panel_df).drop("health_z").collect())
    assert [row[2:] for row in rows] == [
        (2, 50, "Watch"),
        (4, 25, "At-Risk"),
        (5, 60, "Healthy"),
        (2, 50, "Watch"),
        (4, 100, "Strong"),
    ]


def test_point_in_time_scores_have_no_lookahead_bias(scored):
    panel_df = scored.select(*PANEL_COLUMNS)
    before_cutoff = "order_month < DATE '2023-06-01'"
    all_scores_df = score_point_in_time(panel_df)
    assert_same_rows(
        score_point_in_time(panel_df.filter(before_cutoff)).collect(),
        all_scores_df.filter(before_cutoff).collect(),
    )
    latest_df = all_scores_df.filter(f"pool_size = {scored.count()}").select(
        "seller_id", "order_month", "health_score"
    )
    assert not latest_df.isEmpty()
    assert latest_df.exceptAll(scored.select(*latest_df.columns)).isEmpty()


def test_buyer_return_curves(spark, worked_dir):
    assert sorted(buyer_return_curves(spark, worked_dir).collect()) == [
        ("on_time", "good", 14, 2, 1, 0, 0.5),
        ("on_time", "good", 59, 1, 0, 1, 0.5),
        ("undelivered", "none", 0, 1, 0, 1, 0.0),
    ]


def test_health_score_backtest(spark):
    january_levels = [("A", 1, 1), ("B", 1, 2), ("C", 1, 2), ("D", 1, 3)]
    panel_df = make_level_panel(
        spark, [*january_levels, ("A", 5, 1), ("C", 4, 1), ("D", 2, 1), ("D", 3, 1)]
    )
    assert [row[1:] for row in sorted(backtest_health(panel_df).collect())] == [
        ("All", 4, 2, 0.5, 40.0, 30.0, 0.25, 0.875),
        ("At-Risk", 1, 1, 1.0, 10.0, 0.0, 0.0, None),
        ("Healthy", 2, 1, 0.5, 20.0, 10.0, 1 / 6, 0.5),
        ("Strong", 1, 0, 0.0, 10.0, 20.0, 2 / 3, None),
    ]


def test_product_quality_audit(spark, tmp_path):
    sales = [
        ("A", "p1", 1),
        ("A", "p1", 5),
        ("A", "p2", 1),
        ("A", "p3", 1),
        ("B", "p1", 2),
        ("B", "p2", 4),
    ]
    timestamps = ("2020-01-01 00:00:00", "2020-01-02 00:00:00", "2020-01-09 00:00:00")
    tables = {
        "market_orders": [
            marketplaces.make_order(str(i), None, *timestamps)
            for i in range(len(sales))
        ],
        "order_items": [
            marketplaces.make_order_item(str(i), *sale[:2], 1)
            for i, sale in enumerate(sales)
        ]
        * 2,
        "order_reviews": [
            marketplaces.make_review(str(i), sale[2]) for i, sale in enumerate(sales)
        ],
        "products": marketplaces.products(p1="toys", p2="toys"),
    }
    rows = queries.product_quality_audit(
        spark, marketplaces.write(tables, tmp_path)
    ).collect()
    assert sorted(rows) == [
        ("A", "p1", "toys", 2, 1, 3.0, 0.5, 0.0, 2),
        ("A", "p2", "toys", 1, 1, 1.0, 0.5, 0.5, 1),
        ("A", "p3", "Unknown", 1, 1, 1.0, None, None, 3),
        ("B", "p1", "toys", 1, 1, 2.0, 2 / 3, 1 / 3, 1),
        ("B", "p2", "toys", 1, 0, 4.0, 2 / 3, -2 / 3, 2),
    ]


def test_shipping_diagnostics(spark, tmp_path):
    """Use three orders placed Jan 1, approved Jan 2, due to ship by Jan 4 and arrive by Jan 10."""
    orders, items = [], []
    for order_id, shipped_at, delivered_at in [
        ("slow seller", 8, 11),
        ("slow carrier", 4, 13),
        ("fine", 3, 6),
    ]:
        purchased_at, approved_at, shipped_at, delivered_at, estimated_at = (
            f"2020-01-{day:02} 00:00:00" for day in (1, 2, shipped_at, delivered_at, 10)
        )
        fulfillment_times = {
            "order_approved_at": approved_at,
            "order_delivered_carrier_date": shipped_at,
        }
        orders.append(
            marketplaces.make_order(
                order_id, "c", purchased_at, delivered_at, estimated_at
            )
            | fulfillment_times
        )
        items.append(
            marketplaces.make_order_item(order_id, "A", "p", 1)
            | {"shipping_limit_date": datetime(2020, 1, 4)}
        )
    tables = {
        "market_orders": orders,
        "order_items": items,
        "buyer_accounts": [{"customer_id": "c", "customer_state": "North"}],
        "sellers": [{"seller_id": "A", "seller_state": "South"}],
    }
    [row] = queries.shipping_diagnostics(
        spark, marketplaces.write(tables, tmp_path)
    ).collect()
    assert row[2:] == (3, 1, 2, 1, 1, 0, 1.0, 3.0, 5.0, 2.0)
