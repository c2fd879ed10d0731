"""Random forest feature importance of the raw metrics behind the health score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.functions import clip, fields
from stallwatch.operators.forest import ForestSettings, fit_forest
from stallwatch.operators.scaling import fit_scalers
from stallwatch.plans.panel import PANEL_KEY
from stallwatch.sources.schemas import to_ddl

# The eight scored metrics, plus two size metrics that the score does not use.
FOREST_FEATURES = (
    "delivered_rate",
    "on_time_rate",
    "avg_late_days",
    "avg_review_score",
    "good_review_rate",
    "repeat_order_rate",
    "gmv_momentum",
    "order_momentum",
    "log_gmv",
    "order_count",
)

IMPORTANCE_COLUMNS = {
    "feature": "string",
    "importance": "double",
    "importance_rank": "int",
}


class HealthForest:
    """Random forest that predicts ``health_score`` from median-imputed raw metrics.

    Attributes:
        training: The materialized training set, which contains every input seller-month.
    """

    def __init__(
        self, scored_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> None:
        self.training = materialize(
            scored_df.select(*PANEL_KEY, "health_score", *FOREST_FEATURES)
        )
        scalers = fit_scalers(self.training, FOREST_FEATURES, every_fill=True)
        imputed_features = [scaler.filled(name) for name, scaler in scalers.items()]
        self._forest = fit_forest(
            self.training, PANEL_KEY, imputed_features, "health_score", settings
        )

    def importance(self) -> DataFrame:
        """Return each feature's importance (share of the squared error reduction) and rank."""
        importances = dict.fromkeys(FOREST_FEATURES, 0.0)
        if self._forest:
            importances.update(
                zip(FOREST_FEATURES, self._forest.importances(), strict=True)
            )
        ranked_features = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        return create_local_dataframe(
            self.training.sparkSession,
            [
                (feature, importances[feature], rank)
                for rank, feature in enumerate(ranked_features, start=1)
            ],
            to_ddl(IMPORTANCE_COLUMNS),
        )

    def predict(self, scored_df: DataFrame) -> DataFrame:
        """Return each seller-month's predicted score and residual (actual minus predicted)."""
        prediction_sql = "double(NULL)"
        if self._forest:
            # Floating-point error can push the mean leaf value just outside the training range.
            [label_range] = self.training.agg(
                F.min("health_score"), F.max("health_score")
            ).collect()
            scored_df = self._forest.predict(scored_df)
            prediction_sql = clip("prediction", *label_range)
        return scored_df.selectExpr(
            *PANEL_KEY,
            "health_score",
            *fields(
                predicted_score=prediction_sql,
                residual="health_score - predicted_score",
            ),
        )


def select_top_drivers(importance_df: DataFrame, count: int = 8) -> DataFrame:
    """Return the top ``count`` features without renormalizing their importances."""
    top_features_df = importance_df.filter(f"importance_rank <= {count}")
    return top_features_df.select("importance_rank", "feature", "importance")
