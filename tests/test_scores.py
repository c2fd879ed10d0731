"""Test health scores, score driver attribution and playbook rules."""

from dataclasses import replace
from datetime import date

import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.plans.panel import PANEL_COLUMNS, PANEL_KEY
from stallwatch.plans.queries import approx_health_scores
from stallwatch.plans.scores import (
    SCORE_COLUMNS,
    health_band,
    score_health,
    score_panel,
)
from stallwatch.plans.snapshot import with_playbook
from stallwatch.policy import PLAYBOOK, SCORECARD
from tests.comparison import assert_same_rows


def make_level_panel(spark, *levels):
    """Build a one-seller panel with each metric set to the month's level (negated if lower is better)."""
    rows = [
        ("A", date(2020, month, 1), level)
        for month, level in enumerate(levels, start=1)
    ]
    metric_exprs = (
        f"{'-' if name in SCORECARD.lower_is_better else ''}level AS {name}"
        for name in SCORECARD.metrics
    )
    levels_df = create_local_dataframe(
        spark, rows, "seller_id string, order_month date, level double"
    )
    return levels_df.selectExpr(*PANEL_KEY, *metric_exprs)


def test_tied_score_drops_are_attributed_to_first_component(spark):
    rows = sorted(score_panel(make_level_panel(spark, 4, 1, 1, 9)).collect())
    assert [
        (r.health_score, r.health_score_delta, r.health_drop_driver) for r in rows
    ] == [
        (75, None, "no_decline"),
        (37.5, -37.5, "fulfillment"),
        (37.5, 0, "no_decline"),
        (100, 62.5, "no_decline"),
    ]
    assert {row.dominant_issue for row in rows} == {"fulfillment"}


def test_custom_scorecard_overrides_weights_and_bands(spark):
    scorecard = replace(
        SCORECARD,
        component_weights={"growth": -1},
        band_ceilings={"Low": 50},
        top_band="High",
    )
    rows = sorted(score_health(make_level_panel(spark, 1, 2), scorecard).collect())
    assert [(row.health_score, row.health_band) for row in rows] == [
        (100, "High"),
        (50, "Low"),
    ]


def test_scores_do_not_depend_on_row_order(scored):
    shuffled = scored.select(*PANEL_COLUMNS).repartition(7, "gmv")
    assert_same_rows(score_panel(shuffled).collect(), scored.collect())


def test_approximate_scores_are_within_half_a_point(spark, model_dir, scored):
    estimated, exact = (
        df.toPandas().set_index(list(PANEL_KEY)).sort_index()
        for df in (approx_health_scores(spark, model_dir), scored)
    )
    assert estimated.index.equals(exact.index)
    assert (
        estimated[list(SCORE_COLUMNS)] - exact[list(SCORE_COLUMNS)]
    ).abs().to_numpy().max() <= 0.5


@pytest.mark.parametrize(
    ("score", "delta", "issue", "expected"),
    [
        (24.9, None, "fulfillment", ("At-Risk", "High", "shipping help")),
        (25, None, "satisfaction", ("At-Risk", "Medium", "quality audit")),
        (50, None, "retention", ("Watch", "Low", "win-back tools")),
        (60, 5, "unheard of", ("Healthy", "Low", "demand support")),
        (75, None, "growth", ("Healthy", "Low", "nurture")),
        (80, -20, "growth", ("Strong", "High", "nurture")),
        (80, -10, "growth", ("Strong", "Medium", "nurture")),
        (80, -9.9, "growth", ("Strong", "Low", "nurture")),
    ],
)
def test_band_priority_and_action_thresholds(spark, score, delta, issue, expected):
    schema = "health_score double, health_score_delta double, dominant_issue string"
    playbook_df = with_playbook(
        create_local_dataframe(spark, [(score, delta, issue)], schema), PLAYBOOK
    )
    actual = playbook_df.selectExpr(
        health_band(), "intervention_priority", "recommended_action"
    )
    assert actual.first() == expected
