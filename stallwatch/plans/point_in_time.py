"""Point-in-time health scores, computed as of the end of each month."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, finite_or_null, number_array
from stallwatch.operators.ranking import percentile_score_sql, rank_against_population
from stallwatch.operators.scaling import ColumnScaler, fit_cumulative_scalers
from stallwatch.plans.panel import PANEL_KEY
from stallwatch.plans.scores import health_band, with_composites
from stallwatch.policy import SCORECARD, Scorecard


def score_point_in_time(
    panel: DataFrame, scorecard: Scorecard = SCORECARD
) -> DataFrame:
    """Score each seller-month using only rows from that month and earlier.

    Each month's cumulative pool has its own medians, means and standard deviations, which also
    change the ordering of earlier rows. A row is therefore evaluated once for every month from its
    own onwards, but ranked only in its own month. In later months it contributes only a sort key
    to the population counts.
    """
    metric_exprs = fields(**{name: finite_or_null(name) for name in scorecard.metrics})
    materialized_df = materialize(panel.selectExpr(*PANEL_KEY, *metric_exprs))
    month_rows = (
        materialized_df.selectExpr("unix_date(order_month)").distinct().collect()
    )
    month_starts = sorted(epoch_day for [epoch_day] in month_rows) or [0]
    pool_index_sql = f"int(array_position({number_array(month_starts, 'int')}, unix_date(order_month)) - 1)"
    indexed_df = materialized_df.selectExpr("*", *fields(own_pool=pool_index_sql))

    scalers = fit_cumulative_scalers(
        indexed_df, scorecard.metrics, "own_pool", len(month_starts)
    )
    z_scores = {
        metric: _z_score_sql(
            metric, scalers[metric], flip=metric in scorecard.lower_is_better
        )
        for metric in scorecard.metrics
    }
    exploded_df = indexed_df.selectExpr(
        "*", f"explode(sequence(own_pool, {len(month_starts) - 1})) AS pool"
    )
    population_df = with_composites(exploded_df, z_scores, scorecard)
    own_month_df = with_composites(
        indexed_df.selectExpr("*", *fields(pool="own_pool")), z_scores, scorecard
    )
    target_df = own_month_df.select(*PANEL_KEY, "pool", "health_z")
    return rank_against_population(
        target_df, population_df, "health_z", "pool", len(month_starts)
    ).selectExpr(
        *PANEL_KEY,
        "pool_size",
        "health_z",
        *fields(
            health_score=percentile_score_sql("rank_sum", "pool_size"),
            health_band=health_band(scorecard),
        ),
    )


def _z_score_sql(metric: str, scalers: Sequence[ColumnScaler], flip: bool) -> str:
    """Return SQL for the metric's z-score, using the scaler fitted to the row's ``pool``."""
    sign = -1 if flip else 1
    fill = _pool_lookup_sql(scaler.fill or 0.0 for scaler in scalers)
    mean = _pool_lookup_sql(scaler.mean for scaler in scalers)
    factor = _pool_lookup_sql(
        sign / scaler.deviation if scaler.deviation else 0.0 for scaler in scalers
    )
    return f"(coalesce({metric}, {fill}) - {mean}) * {factor}"


def _pool_lookup_sql(values: Iterable[float]) -> str:
    return f"get({number_array(values, 'double')}, pool)"
