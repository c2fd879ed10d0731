"""Count invalid input records that scoring would silently drop, double-count or default."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.functions import fields, literal, measures
from stallwatch.operators.stacking import union_all
from stallwatch.plans.facts import translate_products
from stallwatch.plans.orders import RAW_REVIEW_SCORE, with_delivery_measures
from stallwatch.policy import REVIEW_SCALE
from stallwatch.sources.marketplace import Marketplace


def audit_inputs(market: Marketplace) -> DataFrame:
    """Return one row per data quality check, with its checked and failed row counts."""
    min_score, max_score = REVIEW_SCALE
    return union_all(
        [
            _check_foreign_key(
                "line_without_order", market.items, market.orders, "order_id"
            ),
            _check_foreign_key(
                "line_without_seller", market.items, market.sellers, "seller_id"
            ),
            _check_foreign_key(
                "line_without_product", market.items, market.products, "product_id"
            ),
            _check_row_conditions(market.items, line_without_price="price IS NULL"),
            _check_duplicates("line_repeated", market.items),
            _check_foreign_key(
                "review_without_order", market.reviews, market.orders, "order_id"
            ),
            _check_duplicates("review_repeated", market.reviews),
            _check_row_conditions(
                market.reviews,
                review_bad_score=f"({RAW_REVIEW_SCORE} BETWEEN {min_score} AND {max_score}) IS NOT TRUE",
            ),
            _check_foreign_key(
                "order_without_lines", market.orders, market.items, "order_id"
            ),
            _check_foreign_key(
                "order_without_account", market.orders, market.accounts, "customer_id"
            ),
            _check_row_conditions(
                with_delivery_measures(market.orders),
                order_without_purchase_time="order_purchase_timestamp IS NULL",
                delivered_without_time="order_status = 'delivered' AND NOT is_delivered",
                delivered_before_purchase="delivery_seconds < 0",
            ),
            _check_row_conditions(
                translate_products(market),
                product_untranslated="product_category_name IS NOT NULL"
                " AND product_category_name_english IS NULL",
            ),
        ]
    )


def _check_row_conditions(rows: DataFrame, **conditions: str) -> DataFrame:
    """Count the rows matching each row-level failure condition in a single pass."""
    failure_counts = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    return _summarize_checks(rows, "count(*)", **failure_counts)


def _check_duplicates(check_name: str, rows: DataFrame) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    counts_df = rows.groupBy(*rows.columns).count()
    return _summarize_checks(counts_df, "sum(count)", **{check_name: "sum(count - 1)"})


def _check_foreign_key(
    check_name: str, rows: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Count the rows whose ``key`` is null or missing from ``reference_df``.

    Both tables are counted by key in one aggregation, so partial aggregation collapses hot keys
    before the shuffle.
    """
    key_counts_df = (
        rows.selectExpr(key, *fields(uses="1", is_known="false"))
        .union(
            reference_df.selectExpr(
                key, *fields(uses="0", is_known=f"{key} IS NOT NULL")
            )
        )
        .groupBy(key)
        .agg(*measures(uses="sum(uses)", is_known="bool_or(is_known)"))
    )
    return _summarize_checks(
        key_counts_df, "sum(uses)", **{check_name: "sum(if(is_known, 0, uses))"}
    )


def _summarize_checks(
    rows: DataFrame, checked: str, **failure_counts: str
) -> DataFrame:
    aggregates = {
        name: f"coalesce({sql}, 0)"
        for name, sql in {"checked": checked, **failure_counts}.items()
    }
    stack_args = ", ".join(
        f"{literal(name)}, checked, {name}" for name in failure_counts
    )
    return rows.agg(*measures(**aggregates)).selectExpr(
        f"stack({len(failure_counts)}, {stack_args}) AS (check_name, checked_rows, failed_rows)"
    )
