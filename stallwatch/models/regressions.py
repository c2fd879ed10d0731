"""Fixed-effects regressions relating lateness and reviews to reviews, repeat purchases and health.

The models control for size, category and month. They are observational, so they measure association
rather than causation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.functions import fields, literal, measures
from stallwatch.operators.least_squares import (
    FixedEffectsRegression,
    Formula,
    two_sided_p_value,
)
from stallwatch.operators.ordering import with_bucketed_row_number
from stallwatch.sources.schemas import to_ddl

REVIEW_MODEL = "H1_review_delay"
REPEAT_MODEL = "H2_repeat_review_delay"
HEALTH_MODEL = "Health_driver_model"

_SIZE_CONTROLS = ("log_gmv", "log_order_count")
FORMULAS = {
    REVIEW_MODEL: Formula("avg_review_score", ("avg_late_days", *_SIZE_CONTROLS)),
    REPEAT_MODEL: Formula(
        "repeat_order_rate", ("avg_late_days", "avg_review_score", *_SIZE_CONTROLS)
    ),
    HEALTH_MODEL: Formula(
        "health_score",
        (
            "avg_late_days",
            "avg_review_score",
            "repeat_order_rate",
            "gmv_momentum",
            *_SIZE_CONTROLS,
        ),
    ),
}
FIXED_EFFECTS = {"category": "category_group", "month": "month"}

# Rates computed from fewer orders than this are too noisy to model.
MIN_ORDERS = 3
TOP_CATEGORIES = 10
OTHER_CATEGORIES = "Other"

ESTIMATE_COLUMNS = {
    "model": "string",
    "term": "string",
    "coefficient": "double",
    "std_error": "double",
    "p_value": "double",
    "n_obs": "bigint",
    "r_squared": "double",
}


def rank_categories(panel_df: DataFrame, keep: int = TOP_CATEGORIES) -> DataFrame:
    """Rank categories by their number of seller-months with at least ``MIN_ORDERS`` orders.

    Categories outside the top ``keep`` are grouped as ``OTHER_CATEGORIES``.
    """
    ranked_df = with_bucketed_row_number(
        _count_categories(_filter_by_min_orders(panel_df)),
        "_rank",
        by=[],
        slice_by="-seller_months",
        order_by=["primary_category"],
    )
    category_group = (
        f"if(_rank <= {keep}, primary_category, {literal(OTHER_CATEGORIES)})"
    )
    return ranked_df.selectExpr(
        "primary_category",
        "seller_months",
        *fields(category_rank="int(_rank)", category_group=category_group),
    )


def build_regression_sample(
    scored_df: DataFrame, keep: int = TOP_CATEGORIES
) -> DataFrame:
    """Build the sample for all three models: complete rows with at least ``MIN_ORDERS`` orders.

    The top categories are selected before rows with missing values are dropped.
    """
    numeric_cols = ["order_count", "health_score", *FORMULAS[HEALTH_MODEL].terms]
    eligible_df = materialize(
        _filter_by_min_orders(scored_df).selectExpr(
            "seller_id",
            *fields(month="order_month_str"),
            "primary_category",
            *numeric_cols,
        )
    )
    ranked_df = _count_categories(eligible_df).orderBy(
        desc("seller_months"), "primary_category"
    )
    category = col("primary_category")
    is_top_category = category.isin(
        [row.primary_category for row in ranked_df.take(keep)]
    )
    category_group = (
        when(is_top_category, category)
        .otherwise(OTHER_CATEGORIES)
        .alias("category_group")
    )
    return eligible_df.dropna(subset=numeric_cols).select(
        "seller_id", "month", category_group, *numeric_cols
    )


def fit_regressions(scored_df: DataFrame) -> FixedEffectsRegression:
    """Fit the three models on the scored panel."""
    return FixedEffectsRegression(
        build_regression_sample(scored_df), FORMULAS, FIXED_EFFECTS
    )


def estimate_all_coefficients(scored_df: DataFrame) -> DataFrame:
    """Return all coefficients of each model, including category and month fixed effects."""
    rows = [
        (model, term, coefficient)
        for model, fit in fit_regressions(scored_df).fits.items()
        for term, coefficient in fit.coefficients.items()
    ]
    return create_local_dataframe(
        scored_df.sparkSession, rows, "model string, term string, coefficient double"
    )


def estimate_drivers(scored_df: DataFrame) -> DataFrame:
    """Return each model's numeric terms with robust standard errors and fit statistics."""
    regression = fit_regressions(scored_df)
    rows = []
    for (model, term), std_error in sorted(regression.robust_errors().items()):
        fit = regression.fits[model]
        coefficient = fit.coefficients[term]
        p_value = two_sided_p_value(coefficient, std_error)
        rows.append(
            (model, term, coefficient, std_error, p_value, fit.n_obs, fit.r_squared)
        )
    return create_local_dataframe(
        scored_df.sparkSession, rows, to_ddl(ESTIMATE_COLUMNS)
    )


def _filter_by_min_orders(panel_df: DataFrame) -> DataFrame:
    return panel_df.filter(f"order_count >= {MIN_ORDERS}")


def _count_categories(panel_df: DataFrame) -> DataFrame:
    return panel_df.groupBy("primary_category").agg(*measures(seller_months="count(*)"))
