"""Entry points for data quality checks, each computed from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster.workspace import resolve_output_path
from stallwatch.quality.audit import audit_inputs
from stallwatch.quality.reconciliation import find_dropped_lines, reconcile_stages
from stallwatch.sources.files import write_parquet
from stallwatch.sources.marketplace import Marketplace


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations, duplicate rows and invalid values in the inputs."""
    return audit_inputs(Marketplace.from_parquet(spark, data_dir))


def dropped_order_lines(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine the order lines excluded from seller metrics to Parquet and read them back."""
    dropped_df = find_dropped_lines(Marketplace.from_parquet(spark, data_dir))
    return write_parquet(
        dropped_df, resolve_output_path(spark, quarantine_dir, "dropped_order_lines")
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, seller count and GMV per stage, to detect data loss or double counting."""
    return reconcile_stages(Marketplace.from_parquet(spark, data_dir))
