"""Health scoring: standardise, weight and rank the metrics, then attribute score changes.

Statistics and ranks are computed across all sellers and months, so new data restates historical
scores. Always apply filters after scoring, never before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.functions import (
    fields,
    first_match,
    label_of_least,
    literal,
    weighted_sum,
)
from stallwatch.operators.ranking import (
    percentile_score_sql,
    with_approximate_percentiles,
    with_rank_sums,
)
from stallwatch.operators.scaling import fit_scalers
from stallwatch.plans.panel import PANEL_KEY, SELLER_HISTORY_WINDOW
from stallwatch.policy import COMPONENTS, COMPOSITES, NO_DECLINE, SCORECARD, Scorecard

SCORE_COLUMNS = tuple(f"{name}_score" for name in COMPOSITES)
DELTA_COLUMNS = tuple(f"{score}_delta" for score in SCORE_COLUMNS)


def score_panel(panel: DataFrame, scorecard: Scorecard = SCORECARD) -> DataFrame:
    """Add z-scores, the five 0 to 100 scores, the health band, score deltas and their drivers.

    If health declined since the seller's previous active month, ``health_drop_driver`` is the
    component with the largest drop. ``dominant_issue`` is the month's lowest-scoring component.
    """
    ranked_df = _with_scores(standardize_panel(panel, scorecard), COMPOSITES, scorecard)
    deltas = {
        f"{name}_score_delta": percentile_score_sql(
            f"_{name} - lag(_{name}) {SELLER_HISTORY_WINDOW}", "pool_size"
        )
        for name in COMPOSITES
    }
    drop_driver_sql = label_of_least(
        {name: f"{name}_score_delta" for name in COMPONENTS}
    )
    return ranked_df.selectExpr("*", *fields(**deltas)).selectExpr(
        _exclude_ranks_sql(COMPOSITES),
        *fields(
            health_drop_driver=f"if(health_score_delta < 0, {drop_driver_sql}, {literal(NO_DECLINE)})",
            dominant_issue=label_of_least(
                {name: f"{name}_score" for name in COMPONENTS}
            ),
        ),
    )


def score_health(panel: DataFrame, scorecard: Scorecard = SCORECARD) -> DataFrame:
    """Add only z-scores, ``health_score`` and ``health_band``, ranking one composite of five."""
    ranked_df = _with_scores(standardize_panel(panel, scorecard), ["health"], scorecard)
    return ranked_df.selectExpr(_exclude_ranks_sql(["health"]))


def score_panel_approximately(
    panel: DataFrame, scorecard: Scorecard = SCORECARD, max_error: float = 0.5
) -> DataFrame:
    """Add the five scores, accurate to ``max_error`` points, and the health band without a sort."""
    scored_df = with_approximate_percentiles(
        standardize_panel(panel, scorecard),
        {f"{name}_score": f"{name}_z" for name in COMPOSITES},
        max_error,
    )
    return scored_df.selectExpr("*", *fields(health_band=health_band(scorecard)))


def standardize_panel(panel: DataFrame, scorecard: Scorecard = SCORECARD) -> DataFrame:
    """Materialize the panel and add a ``_z`` column for each metric, each component and health.

    Missing metrics are imputed with the median for scoring. The raw columns keep their nulls.
    """
    materialized_df = materialize(panel)
    z_scores = {
        metric: scaler.z_score(metric, flip=metric in scorecard.lower_is_better)
        for metric, scaler in fit_scalers(materialized_df, scorecard.metrics).items()
    }
    return with_composites(materialized_df, z_scores, scorecard)


def report_scaler_stats(
    panel: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Return the imputation and scaling statistics of ``standardize_panel``, one row per metric."""
    materialized_df = materialize(panel.select(*scorecard.metrics))
    scalers = fit_scalers(materialized_df, scorecard.metrics, every_fill=True)
    return create_local_dataframe(
        panel.sparkSession,
        [
            (metric, *astuple(scaler))
            for metric, scaler in scalers.items()
            if scaler.row_count
        ],
        "metric string, row_count bigint, missing_count bigint,"
        " fill_value double, mean_value double, std_dev double",
    )


def with_composites(
    df: DataFrame, z_scores: Mapping[str, str], scorecard: Scorecard
) -> DataFrame:
    """Add the given metric z-scores and their weighted sums for each component and health."""

    def weighted_z_sql(weights: Mapping[str, float]) -> str:
        return weighted_sum({f"{name}_z": weight for name, weight in weights.items()})

    return df.selectExpr(
        "*",
        *fields(
            **{f"{metric}_z": sql for metric, sql in z_scores.items()},
            **{
                f"{name}_z": weighted_z_sql(scorecard.metric_weights[name])
                for name in COMPONENTS
            },
            health_z=weighted_z_sql(scorecard.component_weights),
        ),
    )


def health_band(scorecard: Scorecard = SCORECARD) -> str:
    """Return SQL that maps ``health_score`` to its band."""
    rules = {
        band: f"health_score <= {ceiling}"
        for band, ceiling in scorecard.band_ceilings.items()
    }
    return first_match(rules, scorecard.top_band)


def _with_scores(
    df: DataFrame, composites: Sequence[str], scorecard: Scorecard
) -> DataFrame:
    """Add the given composites' scores and the band, keeping each rank sum in ``_<name>``."""
    rank_inputs = {f"_{name}": f"{name}_z" for name in composites}
    ranked_df = with_rank_sums(df, PANEL_KEY, rank_inputs, gather_by=["seller_id"])
    scores = {
        f"{name}_score": percentile_score_sql(f"_{name}", "pool_size")
        for name in composites
    }
    return ranked_df.selectExpr(
        "*", *fields(**scores, health_band=health_band(scorecard))
    )


def _exclude_ranks_sql(composites: Sequence[str]) -> str:
    return f"* EXCEPT (pool_size, {', '.join(f'_{name}' for name in composites)})"
