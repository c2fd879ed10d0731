"""Schemas, sort orders and locations of the seven output tables of a scoring run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster import filesystem
from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.functions import literal, measures, money_sum
from stallwatch.models.effects import REGRESSION_COLUMNS
from stallwatch.models.importance import IMPORTANCE_COLUMNS
from stallwatch.operators.stacking import union_all
from stallwatch.plans.panel import PANEL_COLUMNS, PANEL_KEY
from stallwatch.plans.scores import DELTA_COLUMNS, SCORE_COLUMNS
from stallwatch.policy import COMPOSITES, SCORECARD
from stallwatch.reports.dashboard import INTERVENTION_COLUMNS
from stallwatch.sources.files import read_csv, write_csv
from stallwatch.sources.schemas import ColumnTypes

# Optional on read: a run with a custom scorecard may not produce all of these columns.
_METRIC_Z_SCORE_COLUMNS = {f"{name}_z": "double" for name in SCORECARD.metrics}
_SCORED_COLUMNS = (
    PANEL_COLUMNS
    | _METRIC_Z_SCORE_COLUMNS
    | {f"{name}_z": "double" for name in COMPOSITES}
    | dict.fromkeys(SCORE_COLUMNS, "double")
    | {"health_band": "string"}
    | dict.fromkeys(DELTA_COLUMNS, "double")
    | {"health_drop_driver": "string", "dominant_issue": "string"}
)
_LIFETIME_COLUMNS = {
    "active_months": "bigint",
    "lifetime_gmv": "double",
    "lifetime_orders": "bigint",
}
_LIFETIME_MEAN_COLUMNS = {
    "avg_health_score": "double",
    "avg_monthly_gmv": "double",
    "lifetime_gmv_log": "double",
}
_SEGMENT_COLUMNS = {"cluster_id": "int", "segment": "string"}
_RECOMMENDATION_COLUMNS = {
    "recommended_action": "string",
    "intervention_priority": "string",
}
_LATEST_RECOMMENDATION_COLUMNS = {
    f"latest_{name}": dtype for name, dtype in _RECOMMENDATION_COLUMNS.items()
}


class Output(NamedTuple):
    """Schema, sort order and destination of an output table."""

    columns: ColumnTypes
    order_by: Sequence[str]
    for_dashboard: bool = False


OUTPUTS = {
    "seller_month_metrics": Output(PANEL_COLUMNS, PANEL_KEY),
    "seller_month_scores": Output(_SCORED_COLUMNS, PANEL_KEY),
    "seller_segments": Output(
        _SCORED_COLUMNS
        | _LIFETIME_COLUMNS
        | _LIFETIME_MEAN_COLUMNS
        | _SEGMENT_COLUMNS
        | _RECOMMENDATION_COLUMNS,
        ["seller_id"],
    ),
    "driver_importance": Output(IMPORTANCE_COLUMNS, ["importance_rank"]),
    "driver_regressions": Output(REGRESSION_COLUMNS, ["model", "term"]),
    "dashboard_dataset": Output(
        _SCORED_COLUMNS
        | _SEGMENT_COLUMNS
        | _LATEST_RECOMMENDATION_COLUMNS
        | _LIFETIME_COLUMNS
        | _RECOMMENDATION_COLUMNS,
        PANEL_KEY,
        for_dashboard=True,
    ),
    "intervention_list": Output(
        INTERVENTION_COLUMNS, ["seller_id"], for_dashboard=True
    ),
}


@dataclass(frozen=True)
class OutputFolders:
    """Output locations of a run. Each table gets its own directory of CSV files with headers."""

    output_dir: str
    dashboard_dir: str

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        parent_dir = (
            self.dashboard_dir if OUTPUTS[name].for_dashboard else self.output_dir
        )
        return filesystem.join(parent_dir, name)

    def write(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables``, overwriting any existing outputs."""
        run_concurrently(
            spark,
            [
                partial(write_csv, df, self.path(name), OUTPUTS[name].order_by)
                for name, df in tables.items()
            ],
        )

    def read(self, spark: SparkSession, names: Sequence[str]) -> list[DataFrame]:
        """Read outputs with their schemas. Raise an error listing any missing or incomplete."""
        filesystem.require_paths(spark, map(self.path, names))
        success_markers = {
            name: filesystem.join(self.path(name), "_SUCCESS") for name in names
        }
        if incomplete := [
            name
            for name in names
            if not filesystem.exists(spark, success_markers[name])
        ]:
            raise FileNotFoundError(
                f"Output not completed: {', '.join(map(self.path, incomplete))}"
            )
        read_output = partial(read_csv, spark, optional=_METRIC_Z_SCORE_COLUMNS)
        return run_concurrently(
            spark,
            [
                partial(read_output, self.path(name), OUTPUTS[name].columns)
                for name in names
            ],
        )


def compute_output_control_totals(
    spark: SparkSession, folders: OutputFolders
) -> DataFrame:
    """Return control totals for each output, with null where a table lacks the source column."""
    tables = folders.read(spark, list(OUTPUTS))
    return union_all(map(_compute_control_totals, OUTPUTS, tables))


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    output = OUTPUTS[name]
    gmv_column = "gmv" if "order_month" in output.order_by else "lifetime_gmv"

    def agg_or_null(column: str, agg_expr: str, dtype: str) -> str:
        return agg_expr if column in output.columns else f"{dtype}(NULL)"

    return rows.agg(
        *measures(
            output=literal(name),
            row_count="count(*)",
            sellers=agg_or_null("seller_id", "count(DISTINCT seller_id)", "bigint"),
            total_gmv=agg_or_null(gmv_column, money_sum(gmv_column), "double"),
            avg_health=agg_or_null("health_score", "avg(health_score)", "double"),
        )
    )
