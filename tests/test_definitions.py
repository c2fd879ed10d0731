"""Test that every query with an exact result matches its reference SQL definition."""

import pytest

from stallwatch.definitions import build_definition_sql
from stallwatch.exploration import queries as exploration
from stallwatch.jobs import queries as jobs
from stallwatch.models import queries as models
from stallwatch.plans import queries as plans
from stallwatch.quality import queries as quality
from stallwatch.reports import queries as reports
from tests.comparison import assert_matches_sql

BUILDERS_BY_DEFINITION = {
    "order_times": plans.parse_order_times,
    "delivery_measures": plans.delivery_measures,
    "order_line_categories": plans.order_line_categories,
    "order_seller_rollup": plans.order_seller_rollup,
    "order_review_rollup": plans.order_review_rollup,
    "repeat_order_sequence": plans.repeat_order_sequence,
    "order_seller_facts": plans.order_seller_facts,
    "seller_month_sales": plans.seller_month_sales,
    "seller_momentum": plans.seller_momentum,
    "seller_month_metrics": plans.seller_month_metrics,
    "metric_scaling_stats": plans.metric_scaling_stats,
    "metric_zscores": plans.metric_zscores,
    "percentile_scores": plans.percentile_scores,
    "point_in_time_scores": plans.point_in_time_scores,
    "health_drop_drivers": plans.health_drop_drivers,
    "actions_and_priorities": plans.actions_and_priorities,
    "seller_month_scores": plans.seller_month_scores,
    "latest_seller_snapshot": plans.latest_seller_snapshot,
    "cluster_features": models.cluster_features,
    "top_category_groups": models.top_category_groups,
    "regression_sample": models.regression_sample,
    "buyer_return_curves": models.buyer_return_curves,
    "health_score_backtest": models.health_score_backtest,
    "shipping_diagnostics": reports.shipping_diagnostics,
    "product_quality_audit": reports.product_quality_audit,
    "marketplace_headlines": reports.marketplace_headlines,
    "monthly_health_trend": reports.monthly_health_trend,
    "band_mix": reports.band_mix,
    "change_decomposition": reports.change_decomposition,
    "reviews_by_lateness": reports.reviews_by_lateness,
    "band_transitions": reports.band_transitions,
    "flagged_seller_recovery": reports.flagged_seller_recovery,
    "filter_domains": reports.filter_domains,
    "risk_overview": reports.risk_overview,
    "cohort_kpis": reports.cohort_kpis,
    "weakest_driver_mix": reports.weakest_driver_mix,
    "component_means": reports.component_means,
    "intervention_queue": reports.intervention_queue,
    "item_review_rows": exploration.item_review_rows,
    "item_weighted_monthly": exploration.item_weighted_monthly,
    "repeat_buyers": exploration.repeat_buyers,
    "repeat_buyer_items": exploration.repeat_buyer_items,
    "lifetime_repeat_rate": exploration.lifetime_repeat_rate,
    "item_numeric_profile": exploration.item_numeric_profile,
    "monthly_numeric_profile": exploration.monthly_numeric_profile,
    "score_extremes": exploration.score_extremes,
    "correlation_matrix": exploration.correlation_matrix,
    "input_quality_audit": quality.input_quality_audit,
    "dropped_order_lines": quality.dropped_order_lines,
    "run_reconciliation": quality.run_reconciliation,
    "sorted_month_metrics": jobs.export_metrics_csv,
    "restated_scores": jobs.merge_restated_scores,
}

# Queries that fit statistics or still return rows on empty input.
EMPTY_INPUT_SENSITIVE_TABLES = (
    "metric_scaling_stats",
    "point_in_time_scores",
    "buyer_return_curves",
    "health_score_backtest",
    "marketplace_headlines",
    "cohort_kpis",
    "item_numeric_profile",
    "correlation_matrix",
    "run_reconciliation",
    "sorted_month_metrics",
    "restated_scores",
)


@pytest.mark.parametrize("name", BUILDERS_BY_DEFINITION)
def test_query_matches_definition(spark, data_dir, name):
    assert_matches_sql(
        BUILDERS_BY_DEFINITION[name](spark, data_dir),
        data_dir,
        build_definition_sql(name),
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_TABLES)
def test_query_matches_definition_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        BUILDERS_BY_DEFINITION[name](spark, empty_dir),
        empty_dir,
        build_definition_sql(name),
    )


def test_audit_lists_all_checks_on_empty_input(spark, empty_dir):
    rows = quality.input_quality_audit(spark, empty_dir).collect()
    assert len({row.check_name for row in rows}) == 14
    assert {(row.checked_rows, row.failed_rows) for row in rows} == {(0, 0)}
