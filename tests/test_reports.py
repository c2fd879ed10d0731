"""Test segment-based and approximate reports against reference results computed in pandas."""

from itertools import product

import pandas as pd
import pytest

from stallwatch.definitions import build_definition_sql
from stallwatch.exploration.profiles import PROFILE_QUANTILES
from stallwatch.exploration.queries import approx_item_profile
from stallwatch.policy import COMPONENTS, PRIORITIES
from stallwatch.reports import cohorts, queries
from stallwatch.reports.dashboard import (
    CARD_COLUMNS,
    FILTER_COLUMNS,
    attach_segments,
    build_cards,
)
from tests.comparison import assert_same_rows, run_sql

PRIORITY_FILTERS = ("All", *PRIORITIES)


@pytest.fixture(scope="module")
def sellers(segments):
    return segments.toPandas()


@pytest.fixture(scope="module")
def months(scored, segments):
    return attach_segments(scored, segments).toPandas()


def filter_cohort(sellers, segment="All", priority="All"):
    in_segment = (sellers["segment"] == segment) | (segment == "All")
    has_priority = (sellers["intervention_priority"] == priority) | (priority == "All")
    return sellers[in_segment & has_priority]


def gmv_at_risk(pdf):
    return float(pdf["lifetime_gmv"][pdf["intervention_priority"] != "Low"].sum())


def query_reference_table(data_dir, name):
    result = run_sql(data_dir, build_definition_sql(name))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def test_monthly_rows_have_current_segment_and_per_month_action(
    model_dir, months, sellers
):
    current = sellers.set_index("seller_id").loc[months["seller_id"]].reset_index()
    assert months["segment"].equals(current["segment"])
    assert months["latest_intervention_priority"].equals(
        current["intervention_priority"]
    )
    actions = run_sql(model_dir, build_definition_sql("actions_and_priorities"))
    columns = [
        "seller_id",
        "order_month",
        "recommended_action",
        "intervention_priority",
    ]
    assert_same_rows(months[columns].to_numpy(), actions.select(*columns).fetchall())


def test_cards_match_latest_row_per_seller(spark, model_dir, scored, segments, months):
    latest = (
        months.sort_values("order_month")
        .groupby("seller_id")
        .tail(1)[list(CARD_COLUMNS)]
    )
    assert_same_rows(
        build_cards(attach_segments(scored, segments)).collect(), latest.to_numpy()
    )
    assert_same_rows(
        queries.seller_cards(spark, model_dir).collect(), latest.to_numpy()
    )


def test_segment_trend(spark, model_dir, months):
    expected = months.groupby(["order_month_str", "segment"])["health_score"].agg(
        ["mean", "size"]
    )
    actual = queries.segment_health_trend(spark, model_dir)
    assert_same_rows(actual.collect(), expected.reset_index().to_numpy())


def test_segment_mix(spark, model_dir, sellers):
    expected = []
    for priority in PRIORITY_FILTERS:
        cohort = filter_cohort(sellers, priority=priority)
        for position, (segment, group) in enumerate(cohort.groupby("segment"), start=1):
            expected.append((priority, segment, len(group), len(cohort), position))
    assert_same_rows(queries.segment_mix(spark, model_dir).collect(), expected)


def test_segment_cohort_summary(spark, model_dir, sellers):
    rows = queries.segment_cohort_summary(spark, model_dir).collect()
    filter_combinations = product({"All", *sellers["segment"]}, PRIORITY_FILTERS)
    assert sorted(row[:2] for row in rows) == sorted(filter_combinations)
    for segment, priority, *metrics in rows:
        cohort = filter_cohort(sellers, segment, priority)
        expected = [
            len(cohort),
            cohort["health_score"].median(),
            gmv_at_risk(cohort),
            len(filter_cohort(cohort, priority="High")),
            *((cohort["dominant_issue"] == name).sum() for name in COMPONENTS),
            *(cohort[f"{name}_score"].mean() for name in COMPONENTS),
        ]
        assert metrics == pytest.approx(pd.Series(expected).fillna(0).tolist())


def test_segment_queues(spark, model_dir, sellers):
    urgency = sellers["intervention_priority"].map(PRIORITIES.index)
    ranked = sellers.assign(urgency=urgency).sort_values(
        ["urgency", "health_score", "seller_id"]
    )
    expected = []
    for segment, priority in product(set(sellers["segment"]), PRIORITY_FILTERS):
        queue = filter_cohort(ranked, segment, priority)["seller_id"]
        for rank, seller_id in enumerate(queue.head(30), start=1):
            expected.append((segment, priority, rank, seller_id, len(queue)))
    rows = queries.segment_intervention_queues(spark, model_dir).collect()
    assert_same_rows([(*row[:4], row.cohort_size) for row in rows], expected)


def test_segment_risk_overview(spark, model_dir, months):
    expected = []
    for filter_mask, flags in enumerate(product((False, True), repeat=3)):
        wildcards = {
            name: "All"
            for name, is_on in zip(FILTER_COLUMNS, flags, strict=True)
            if not is_on
        }
        masked = months.assign(**wildcards).sort_values("order_month")
        latest = masked.drop_duplicates([*FILTER_COLUMNS, "seller_id"], keep="last")
        for (segment, *filters), group in latest.groupby(["segment", *FILTER_COLUMNS]):
            at_risk = int((group["health_band"] == "At-Risk").sum())
            metrics = (
                len(group),
                at_risk,
                float(group["health_score"].median()),
                gmv_at_risk(group),
            )
            expected.append((segment, filter_mask, *filters, *metrics))
    assert_same_rows(
        queries.segment_risk_overview(spark, model_dir).collect(), expected
    )


def test_select_cohort_filters_by_segment_and_priority(segments, sellers):
    for filters in product(
        ["All", sellers["segment"][0], "No such segment"], ["All", "Low"]
    ):
        assert cohorts.select_cohort(segments, *filters).count() == len(
            filter_cohort(sellers, *filters)
        )


@pytest.mark.parametrize("folder", ["data_dir", "model_dir"])
def test_approx_buyer_reach_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = query_reference_table(data_dir, "order_seller_facts")
    month = facts["order_purchase_timestamp"].dt.strftime("%Y-%m")
    periods = pd.concat([facts.assign(period=month), facts.assign(period="All")])
    exact = periods.groupby(["seller_id", "period"])["customer_unique_id"].agg(
        ["size", "nunique"]
    )
    rows = queries.approx_buyer_reach(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        order_count, buyer_count = exact.loc[row.seller_id, row.period]
        assert row.order_count == order_count
        assert row.approx_buyers == pytest.approx(buyer_count, rel=0.03)


def test_approx_item_quantiles_are_within_rank_error(spark, data_dir):
    items = query_reference_table(data_dir, "item_review_rows")
    periods = pd.concat([items, items.assign(order_month_str="All")])
    long_pdf = periods.melt("order_month_str", ["raw_delay", "price"]).dropna()
    groups = long_pdf.groupby(["variable", "order_month_str"])["value"]
    rows = approx_item_profile(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.variable, row.period)).astype(float)
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for column, quantile in PROFILE_QUANTILES.items():
            assert (values < row[column]).mean() <= quantile + 0.005
            assert (values <= row[column]).mean() >= quantile - 0.005
