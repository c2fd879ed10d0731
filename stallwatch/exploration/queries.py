"""Exploratory queries, each computed from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.exploration import profiles
from stallwatch.exploration.items import build_item_rows, summarize_item_months
from stallwatch.exploration.loyalty import (
    find_repeat_buyers,
    filter_repeat_buyers,
    compute_repeat_rate,
)
from stallwatch.exploration.score import (
    score_exploratory_months,
    find_top_and_bottom_months,
    with_exploratory_score,
)
from stallwatch.sources.marketplace import Marketplace


def item_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line and review, with its buyer and delay in whole days."""
    return build_item_rows(Marketplace.from_parquet(spark, data_dir))


def item_weighted_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller-month metrics with every (order line, review) pair weighted equally."""
    return summarize_item_months(Marketplace.from_parquet(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers who ordered more than once from the same seller."""
    return find_repeat_buyers(Marketplace.from_parquet(spark, data_dir))


def repeat_buyer_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item rows of seller-buyer pairs with more than one order."""
    market = Marketplace.from_parquet(spark, data_dir)
    return build_item_rows(market, keep=lambda df: filter_repeat_buyers(df, market))


def lifetime_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each seller's lifetime orders that came from repeat buyers."""
    return compute_repeat_rate(Marketplace.from_parquet(spark, data_dir))


def item_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distribution statistics for item-row delay, review score and price."""
    return profiles.profile_items(Marketplace.from_parquet(spark, data_dir))


def approx_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of delay and price, to validate the clipping limits."""
    return profiles.profile_item_quantiles(Marketplace.from_parquet(spark, data_dir))


def monthly_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distribution statistics for the exploratory seller-month metrics and score."""
    return profiles.profile_months(
        score_exploratory_months(Marketplace.from_parquet(spark, data_dir))
    )


def score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five seller-months by exploratory score."""
    return find_top_and_bottom_months(
        with_exploratory_score(item_weighted_monthly(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the exploratory score, delay, review metrics and GMV."""
    return profiles.correlate_monthly_metrics(
        with_exploratory_score(item_weighted_monthly(spark, data_dir))
    )
