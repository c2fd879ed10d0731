"""Jobs that read a directory of Parquet exports, write an output and return the written data.

Each job writes under ``output_dir``. The default is the shared scratch directory, which exists
until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster.workspace import resolve_output_path
from stallwatch.jobs.exports import export_interventions, export_panel, export_snapshot
from stallwatch.jobs.month_close import ScoreHistory
from stallwatch.jobs.trials import assign_trial_arms
from stallwatch.models.queries import seller_segments
from stallwatch.plans.queries import (
    latest_seller_snapshot,
    load_scoring_metrics,
    seller_month_metrics,
)
from stallwatch.plans.scores import score_panel
from stallwatch.plans.snapshot import build_latest_snapshot, with_playbook


def export_metrics_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly panel as sorted CSV that downstream jobs can read with its schema."""
    path = resolve_output_path(spark, output_dir, "seller_month_metrics")
    return export_panel(seller_month_metrics(spark, data_dir), path)


def export_snapshot_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each seller's latest snapshot as JSON records with explicit nulls."""
    path = resolve_output_path(spark, output_dir, "seller_snapshot")
    return export_snapshot(latest_seller_snapshot(spark, data_dir), path)


def intervention_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each seller's segment, health, action and priority for the outreach teams."""
    path = resolve_output_path(spark, output_dir, "intervention_list")
    return export_interventions(seller_segments(spark, data_dir), path)


def merge_restated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the latest month and return the history, including restated earlier scores."""
    history = ScoreHistory(
        spark, resolve_output_path(spark, output_dir, "score_history")
    )
    history.close_newest_month(load_scoring_metrics(spark, data_dir))
    return history.read()


def intervention_trial_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Pair similar flagged sellers and randomise each pair into treatment and control."""
    recommendations_df = with_playbook(
        build_latest_snapshot(score_panel(load_scoring_metrics(spark, data_dir)))
    )
    return assign_trial_arms(
        recommendations_df,
        resolve_output_path(spark, output_dir, "trial_assignment"),
        seed,
    )
