"""Batch job that builds metrics, scores, segments, driver models and action lists from exports."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.cluster.workspace import cached, materialize, scratch_scope
from stallwatch.jobs.outputs import OutputFolders
from stallwatch.models.effects import summarize_regressions
from stallwatch.models.importance import HealthForest
from stallwatch.models.segments import MAX_CLUSTERS, segment_sellers
from stallwatch.operators.forest import ForestSettings
from stallwatch.operators.kmeans import KMeansSettings
from stallwatch.plans.panel import PANEL_COLUMNS, PANEL_KEY, build_panel
from stallwatch.plans.scores import score_panel
from stallwatch.policy import PLAYBOOK, SCORECARD, Playbook, Scorecard
from stallwatch.reports.dashboard import attach_segments, list_interventions
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)

_SELLER_MONTHS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class RunSettings:
    """Tunable parameters of a scoring run."""

    scorecard: Scorecard = SCORECARD
    playbook: Playbook = PLAYBOOK
    max_clusters: int = MAX_CLUSTERS
    kmeans: KMeansSettings = KMeansSettings()
    forest: ForestSettings = ForestSettings()


@dataclass(frozen=True)
class RunReport:
    """Row counts and output paths of a completed run."""

    seller_months: int
    sellers: int
    outputs: Mapping[str, str]


def run_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dashboard_dir: str,
    *,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
    settings: RunSettings = RunSettings(),
) -> RunReport:
    """Read the seven CSV exports in ``data_dir`` and write the seven outputs as CSV.

    Nothing is written until every table and model has been computed, so a failed computation leaves
    the previous outputs intact. Outputs are overwritten, so the job is always safe to rerun. List
    tables without multiline fields in ``single_line`` so that their large files can be split
    across tasks.
    """
    exports = Marketplace.from_csv(
        spark, data_dir, file_names=file_names, single_line=single_line
    )
    folders = OutputFolders(output_dir, dashboard_dir)
    with scratch_scope(spark), ExitStack() as cache_stack:
        marketplace = exports.staged(list(TABLE_SCHEMAS))
        tables = compute_outputs(
            marketplace, settings, lambda df: cache_stack.enter_context(cached(df))
        )
        folders.write(spark, tables)
        report = RunReport(
            seller_months=tables["seller_month_scores"].count(),
            sellers=tables["seller_segments"].count(),
            outputs={name: folders.path(name) for name in tables},
        )
    log.info(
        "Scored %d seller-months of %d sellers", report.seller_months, report.sellers
    )
    for name, path in report.outputs.items():
        log.info("Wrote %s to %s", name, path)
    return report


def compute_outputs(
    marketplace: Marketplace,
    settings: RunSettings = RunSettings(),
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> dict[str, DataFrame]:
    """Return the outputs by name, each backed by a materialized table or a fitted model.

    ``persist`` materializes the two wide monthly tables. If it preserves their partitioning, the
    per-seller steps avoid a shuffle and the three monthly outputs share one sort.
    """
    scored_df = persist(score_panel(build_panel(marketplace), settings.scorecard))
    segments_df, importance_df, regressions_df = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: segment_sellers(
                scored_df, settings.max_clusters, settings.kmeans, settings.playbook
            ),
            lambda: HealthForest(scored_df, settings.forest).importance(),
            lambda: summarize_regressions(scored_df),
        ],
    )
    parallelism = scored_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(scored_df.count() / _SELLER_MONTHS_PER_PARTITION)
    )
    dashboard_df = persist(
        attach_segments(scored_df, segments_df, settings.playbook)
        .repartitionByRange(num_partitions, *PANEL_KEY)
        .sortWithinPartitions(*PANEL_KEY)
    )
    return {
        "seller_month_metrics": dashboard_df.select(*PANEL_COLUMNS),
        "seller_month_scores": dashboard_df.select(*scored_df.columns),
        "seller_segments": segments_df,
        "driver_importance": importance_df,
        "driver_regressions": regressions_df,
        "dashboard_dataset": dashboard_df,
        "intervention_list": list_interventions(segments_df),
    }
