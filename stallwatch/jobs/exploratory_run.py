"""Exploratory analysis job that reads five raw exports and writes scores and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster import filesystem
from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.exploration.profiles import (
    correlate_monthly_metrics,
    profile_items,
    profile_months,
)
from stallwatch.exploration.score import (
    score_exploratory_months,
    find_top_and_bottom_months,
)
from stallwatch.quality.inventory import profile_tables
from stallwatch.sources.files import write_csv
from stallwatch.sources.marketplace import Marketplace

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "market_orders",
    "order_items",
    "order_reviews",
    "buyer_accounts",
    "sellers",
)


@dataclass(frozen=True)
class ExplorationResult:
    """The scored seller-months and the output path of each report."""

    scores: DataFrame
    reports: Mapping[str, str]


def run_exploration(
    spark: SparkSession,
    data_dir: str,
    report_dir: str,
    *,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
) -> ExplorationResult:
    """Score the CSV exports in ``data_dir``, and write the scores and five reports as CSV.

    ``single_line`` lists the tables with no multiline fields, which lets Spark split a large file
    across multiple tasks.
    """
    raw_market = Marketplace.from_csv(
        spark,
        data_dir,
        tables=INPUT_TABLES,
        file_names=file_names,
        single_line=single_line,
    )
    market = raw_market.staged(INPUT_TABLES)
    scores = score_exploratory_months(market)

    def write_report(
        name: str, build_df: Callable[[], DataFrame], *order_by: str
    ) -> tuple[str, str]:
        path = filesystem.join(report_dir, name)
        write_csv(build_df(), path, order_by)
        log.info("Wrote %s to %s", name, path)
        return name, path

    reports = [
        ("input_sizes", lambda: profile_tables(market, INPUT_TABLES), "table_name"),
        ("item_profile", lambda: profile_items(market), "variable"),
        ("seller_month_profile", lambda: profile_months(scores), "variable"),
        ("extremes", lambda: find_top_and_bottom_months(scores), "side", "position"),
        (
            "correlations",
            lambda: correlate_monthly_metrics(scores),
            "variable_a",
            "variable_b",
        ),
        ("scores", lambda: scores, "seller_id", "order_month_str"),
    ]
    report_paths = run_concurrently(
        spark, [partial(write_report, *report) for report in reports]
    )
    return ExplorationResult(scores, dict(report_paths))
