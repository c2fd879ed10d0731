"""Item rows, which have one row per order line and review of that order.

An order fans out to (lines x reviews) item rows. Only ``build_item_rows`` performs this expansion.
The other functions count the reviews per order and use that count as a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import clip, fields, measures, month_text, stacked
from stallwatch.operators.joins import (
    KeySkewProbe,
    join_many_to_many,
    skew_aware_lookup_join,
    with_salt_seed,
)
from stallwatch.operators.stacking import union_all
from stallwatch.plans.facts import HAS_SALE_KEY, SALE_KEY
from stallwatch.plans.orders import (
    RAW_REVIEW_SCORE,
    with_delivery_measures,
    with_buyers,
)
from stallwatch.policy import DELAY_LIMITS, MIN_GOOD_REVIEW_SCORE, REVIEW_SCALE
from stallwatch.sources.marketplace import Marketplace

ITEM_VARIABLES = ("raw_delay", "delivery_delay", "review_score", "price", "log_price")

_CLIPPED_REVIEW_SCORE = clip(RAW_REVIEW_SCORE, *REVIEW_SCALE)
# Each line of an order with no reviews still produces one item row.
_ROWS_PER_LINE = "coalesce(reviews, 1)"

# Each entry is (source table or None for orders, weight in item rows per source row,
# SQL expression for each variable).
_VARIABLE_SOURCES = (
    (
        None,
        "lines * rows_per_line",
        {"raw_delay": "raw_delay", "delivery_delay": "delivery_delay"},
    ),
    ("order_reviews", "lines", {"review_score": _CLIPPED_REVIEW_SCORE}),
    ("order_items", "rows_per_line", {"price": "price", "log_price": "log1p(price)"}),
)


def build_item_rows(
    market: Marketplace, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return one row per matched order line and review, with its buyer and delay in whole days.

    ``keep`` filters the order lines after the buyer join and before the review join fans them out.
    """
    orders = with_buyers(_prepare_orders(market), market)
    order_lines = skew_aware_lookup_join(
        with_salt_seed(market.items), orders, "order_id", keys_like=market.item_keys
    )
    reviews = with_salt_seed(market.reviews).selectExpr(
        "order_id", "_lot", *fields(review_score=_CLIPPED_REVIEW_SCORE)
    )
    # order_id can be skewed on either side, and only an inner join can salt both. Add a null
    # placeholder review for each unreviewed order instead of using an outer join.
    unreviewed_orders = market.orders.join(
        reviews.select("order_id").distinct(), "order_id", "anti"
    )
    return join_many_to_many(
        keep(order_lines),
        reviews.unionByName(
            unreviewed_orders.select("order_id"), allowMissingColumns=True
        ),
        "order_id",
        market.item_keys,
        KeySkewProbe(market.reviews, "order_id"),
    ).selectExpr(
        "order_id",
        "order_item_id",
        "seller_id",
        "customer_unique_id",
        "order_month_str",
        "price",
        *fields(log_price="log1p(price)"),
        "raw_delay",
        "delivery_delay",
        "review_score",
        *fields(
            good_review=f"coalesce(review_score >= {MIN_GOOD_REVIEW_SCORE}, false)"
        ),
    )


def aggregate_seller_orders(market: Marketplace) -> DataFrame:
    """Return one row per seller and matched order, with its ``item_rows`` count and ``gmv``."""
    line_totals = market.items.groupBy(*SALE_KEY).agg(
        *measures(lines="count(*)", price="sum(price)")
    )
    sales = skew_aware_lookup_join(
        line_totals, _join_review_totals(market), "order_id", keys_like=market.item_keys
    )
    return sales.selectExpr(
        "*",
        *fields(
            item_rows=f"lines * {_ROWS_PER_LINE}",
            gmv=f"CAST(price * {_ROWS_PER_LINE} AS DECIMAL(38, 2))",
        ),
    )


def summarize_item_months(market: Marketplace) -> DataFrame:
    """Aggregate sales, delay and review metrics per seller-month, weighting item rows equally.

    Lines without a review count toward the denominator of ``good_review_rate``.
    """
    return (
        aggregate_seller_orders(market)
        .filter(f"{HAS_SALE_KEY} AND order_month IS NOT NULL")
        .groupBy("seller_id", "order_month")
        .agg(
            *measures(
                order_month_str=month_text("order_month"),
                gmv="coalesce(double(sum(gmv)), 0D)",
                avg_delay="sum(double(item_rows) * delivery_delay)"
                " / sum(item_rows) FILTER (WHERE delivery_delay IS NOT NULL)",
                avg_review="try_divide(sum(lines * stars), sum(lines * scored_reviews))",
                order_count="count(*)",
                good_review_rate="sum(lines * coalesce(good_reviews, 0)) / sum(item_rows)",
            )
        )
        .drop("order_month")
    )


def build_weighted_item_values(
    market: Marketplace, variables: Sequence[str]
) -> DataFrame:
    """Unpivot item-row variables to long format: month, ``variable``, ``value`` and ``weight``."""
    line_counts = market.items.groupBy("order_id").agg(*measures(lines="count(*)"))
    orders = materialize(
        _join_review_totals(market)
        .join(line_counts, "order_id")
        .selectExpr(
            "order_id",
            "order_month_str",
            "raw_delay",
            "delivery_delay",
            "lines",
            *fields(rows_per_line=_ROWS_PER_LINE),
        )
    )
    unpivoted_dfs = []
    for table, weight, available_exprs in _VARIABLE_SOURCES:
        if selected_exprs := {
            name: sql for name, sql in available_exprs.items() if name in variables
        }:
            source_df = (
                skew_aware_lookup_join(market.table(table), orders, "order_id")
                if table
                else orders
            )
            unpivot_expr = stacked(selected_exprs, "variable", "value")
            unpivoted_dfs.append(
                source_df.selectExpr(
                    "order_month_str", unpivot_expr, *fields(weight=weight)
                )
            )
    return union_all(unpivoted_dfs)


def _prepare_orders(market: Marketplace) -> DataFrame:
    return with_delivery_measures(market.orders).selectExpr(
        "order_id",
        "customer_id",
        "order_month",
        "order_month_str",
        *fields(
            raw_delay="int(floor(delay_days))",
            delivery_delay=clip("raw_delay", *DELAY_LIMITS),
        ),
    )


def _join_review_totals(market: Marketplace) -> DataFrame:
    """Left join orders to their review totals, which are null for orders with no reviews."""
    review_totals = market.reviews.groupBy("order_id").agg(
        *measures(
            reviews="count(*)",
            scored_reviews=f"count({_CLIPPED_REVIEW_SCORE})",
            good_reviews=f"count_if({_CLIPPED_REVIEW_SCORE} >= {MIN_GOOD_REVIEW_SCORE})",
            stars=f"sum({_CLIPPED_REVIEW_SCORE})",
        )
    )
    return _prepare_orders(market).join(review_totals, "order_id", "left")
