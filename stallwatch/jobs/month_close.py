"""Month-end close: merge recomputed scores into the stored score history.

Ranks are computed across all months, so adding a month restates every earlier score. The table
stores each score alongside its previous value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallwatch.cluster.workspace import materialize, scratch_scope
from stallwatch.functions import fields, first_match
from stallwatch.plans.panel import PANEL_KEY
from stallwatch.plans.scores import score_health
from stallwatch.policy import SCORECARD, Scorecard
from stallwatch.sources.versioned import VersionedTable

_CHANGE_CONDITIONS = {
    "inserted": "previous_band IS NULL",
    "band_changed": "previous_band != health_band",
}


class ScoreHistory:
    """Health scores per seller-month as of the last closed month, stored under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, scorecard: Scorecard = SCORECARD
    ) -> None:
        # Each close restates every row, so keep max_parts low to limit accumulated parts.
        self._table = VersionedTable(spark, path, PANEL_KEY, max_parts=3)
        self._scorecard = scorecard

    def read(self) -> DataFrame:
        """Return the current and previous score and band, with the ``change`` type."""
        return self._table.read()

    def close_newest_month(self, panel: DataFrame) -> None:
        """Score the full panel and merge it into the history, writing only changed rows.

        A month can be closed again after late-arriving data. If no score has changed, nothing is
        written and the previous values are preserved. On the first run, the earlier months are
        scored on their own and stored first as a baseline for comparison.
        """
        with scratch_scope(panel.sparkSession):
            panel_df = materialize(panel)
            if not self._table.versions():
                [[latest_month]] = panel_df.agg(F.max("order_month")).collect()
                baseline_df = self._score(
                    panel_df.filter(col("order_month") < latest_month)
                )
                self._table.replace(_classify_changes(baseline_df, stored=None), 0)

            new_scores = materialize(self._score(panel_df))
            stored = self.read()
            changed_count, deleted_count = _count_changed_and_deleted(
                new_scores, stored
            )
            version = self._table.versions()[-1] + 1
            if deleted_count:
                self._table.replace(_classify_changes(new_scores, stored), version)
            elif changed_count:
                self._table.upsert(
                    _classify_changes(new_scores, stored).subtract(stored), version
                )

    def _score(self, panel: DataFrame) -> DataFrame:
        scored_df = score_health(panel, self._scorecard)
        return scored_df.select(*PANEL_KEY, "health_score", "health_band")


def _count_changed_and_deleted(
    new_scores: DataFrame, stored: DataFrame
) -> tuple[int, int]:
    """Count the seller-months whose score differs from the stored one, and those deleted."""
    stored_scores = stored.selectExpr(*PANEL_KEY, *fields(_stored="health_score"))
    joined_df = new_scores.join(stored_scores, list(PANEL_KEY), "full")
    count_exprs = (
        "count_if(NOT health_score <=> _stored)",
        "count_if(health_score IS NULL)",
    )
    return tuple(joined_df.selectExpr(*count_exprs).first())


def _classify_changes(new_scores: DataFrame, stored: DataFrame | None) -> DataFrame:
    if stored is None:
        null_exprs = fields(previous_score="double(NULL)", previous_band="string(NULL)")
        comparison_df = new_scores.selectExpr("*", *null_exprs)
    else:
        previous_exprs = fields(
            previous_score="health_score", previous_band="health_band"
        )
        comparison_df = new_scores.join(
            stored.selectExpr(*PANEL_KEY, *previous_exprs), list(PANEL_KEY), "left"
        )
    return comparison_df.selectExpr(
        "*", *fields(change=first_match(_CHANGE_CONDITIONS, "band_kept"))
    )
