"""Build the dashboard's JSON record sets using only the published outputs of a scoring run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster import filesystem
from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.cluster.workspace import scratch_scope
from stallwatch.functions import fields, literal, measures
from stallwatch.jobs.outputs import OutputFolders
from stallwatch.models.effects import select_headline_effects
from stallwatch.models.importance import select_top_drivers
from stallwatch.operators.stacking import union_all
from stallwatch.reports.dashboard import build_cards
from stallwatch.reports.trends import health_by_month, health_by_segment
from stallwatch.sources.files import write_json

log = logging.getLogger(__name__)


class RecordSetSpec(NamedTuple):
    """A record set's sort order and the field summed for its control total (row count if None)."""

    order_by: Sequence[str]
    control_field: str | None = None


RECORD_SETS = {
    "month_order": RecordSetSpec(["order_month_str"]),
    "monthly": RecordSetSpec(["order_month_str"], "gmv"),
    "monthly_segment": RecordSetSpec(["order_month_str", "segment"], "merchant_months"),
    "latest": RecordSetSpec(["seller_id"], "lifetime_gmv"),
    "interventions": RecordSetSpec(["seller_id"], "lifetime_gmv"),
    "importance": RecordSetSpec(["importance_rank"]),
    "regressions": RecordSetSpec(["model", "term"], "coefficient"),
}


def build_feed(
    spark: SparkSession, output_dir: str, dashboard_dir: str, feed_dir: str
) -> None:
    """Write each record set to its own folder in ``feed_dir``. No score or model is recomputed."""
    outputs = OutputFolders(output_dir, dashboard_dir)
    dashboard, interventions, importance, regressions = outputs.read(
        spark,
        [
            "dashboard_dataset",
            "intervention_list",
            "driver_importance",
            "driver_regressions",
        ],
    )
    with scratch_scope(spark):
        record_sets = {
            "month_order": dashboard.select("order_month_str").dropna().distinct(),
            "monthly": health_by_month(dashboard),
            "monthly_segment": health_by_segment(dashboard),
            "latest": build_cards(dashboard),
            "interventions": interventions,
            "importance": select_top_drivers(importance),
            "regressions": select_headline_effects(regressions),
        }
        run_concurrently(
            spark,
            [
                partial(
                    write_json,
                    record_sets[name],
                    filesystem.join(feed_dir, name),
                    order_by,
                )
                for name, (order_by, _) in RECORD_SETS.items()
            ],
        )
    log.info("Wrote %d record sets to %s", len(record_sets), feed_dir)


def compute_feed_control_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each set's record count, minimum field count and control total from the raw JSON."""
    control_totals = []
    for name, (_, control_field) in RECORD_SETS.items():
        amount_expr = (
            f"get_json_object(value, '$.{control_field}')" if control_field else "1"
        )
        control_totals.append(
            spark.read.text(filesystem.join(feed_dir, name))
            .selectExpr(
                *fields(keys="size(json_object_keys(value))", amount=amount_expr)
            )
            .agg(
                *measures(
                    record_set=literal(name),
                    records="count(*)",
                    fields="coalesce(min(keys), 0)",
                    control_total="coalesce(double(sum(CAST(amount AS DECIMAL(38, 18)))), 0D)",
                )
            )
        )
    return union_all(control_totals)
