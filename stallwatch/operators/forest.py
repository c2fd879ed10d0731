"""Random forest regression: concurrent MLlib subforests for small tables, shards for large ones.

In MLlib every task sends a histogram for every active node of every tree, regardless of its row
count, so the overhead of extra partitions soon outweighs the added parallelism. Because trees are
independent, this module trains subforests concurrently instead. Inputs too large for one partition
are delegated to ``sharded_forest``, which trains the same kind of trees from far fewer and smaller
histograms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.cluster.sizing import get_shuffle_partitions, get_task_memory_mb
from stallwatch.functions import fields, weighted_sum
from stallwatch.operators.sharded_forest import (
    MAX_BINS,
    MAX_DEPTH,
    ShardedForest,
    fit_sharded_forest,
)

_TREES_PER_SUBFOREST = 40
_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The depth limit bounds model size regardless of data size."""

    trees: int = 300
    min_leaf_rows: int = 20
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 64


@dataclass(frozen=True)
class Forest:
    """Ensemble of MLlib subforests fitted on the SQL expressions in ``features``.

    ``groves`` holds the subforests, and ``shares`` weights each by its fraction of the trees.
    """

    ids: Sequence[str]
    features: Sequence[str]
    groves: Sequence[RandomForestRegressionModel]
    shares: Sequence[float]

    def importances(self) -> np.ndarray:
        """Return each feature's mean share of squared error reduction; all 0 if no tree splits."""
        weighted = np.dot(
            self.shares, [model.featureImportances.toArray() for model in self.groves]
        )
        return weighted / (weighted.sum() or 1)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the mean prediction of all trees."""
        predictions_df = _prepare_training_data(
            rows, self.ids, self.features, get_shuffle_partitions(rows.sparkSession)
        )
        for model in self.groves:
            predictions_df = model.transform(predictions_df)
        prediction_cols = (model.getPredictionCol() for model in self.groves)
        mean_sql = weighted_sum(dict(zip(prediction_cols, self.shares, strict=True)))
        return predictions_df.selectExpr(*rows.columns, *fields(prediction=mean_sql))


def fit_forest(
    rows: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    label_col: str,
    settings: ForestSettings = ForestSettings(),
) -> Forest | ShardedForest | None:
    """Fit each tree on its own bootstrap sample of all ``rows``. Return None for empty input.

    ``rows`` should be materialized. Every feature is considered at every split.
    """
    if settings.trees < 1:
        raise ValueError("A forest needs at least one tree.")
    partitions = math.ceil(rows.count() / _ROWS_PER_PARTITION)
    if not partitions:
        return None
    if (
        partitions > 1
        and 0 < settings.max_depth <= MAX_DEPTH
        and 1 < settings.max_bins <= MAX_BINS
    ):
        return fit_sharded_forest(rows, ids, features, label_col, settings)
    # Persist with lineage: the shuffle runs once, and a lost partition is recomputed in the same order.
    training_df = (
        _prepare_training_data(rows, ids, features, partitions)
        .select("_features", label_col)
        .persist()
    )
    # More histogram memory reduces the number of passes without changing the trees.
    histogram_mb = max(16, get_task_memory_mb(rows.sparkSession) // 4)

    def fit_subforest(index: int, num_trees: int) -> RandomForestRegressionModel:
        return _GroveRegressor(
            featuresCol="_features",
            labelCol=label_col,
            predictionCol=f"_grove_{index}",
            numTrees=num_trees,
            minInstancesPerNode=settings.min_leaf_rows,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            featureSubsetStrategy="all",
            maxMemoryInMB=histogram_mb,
            seed=int(np.random.default_rng([settings.seed, index]).integers(2**31)),
        ).fit(training_df)

    num_subforests = math.ceil(settings.trees / _TREES_PER_SUBFOREST)
    tree_counts = [
        len(range(index, settings.trees, num_subforests))
        for index in range(num_subforests)
    ]
    # Each subforest caches a bagged copy of the data, so run only enough to saturate the cores.
    max_concurrency = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / partitions
    )
    try:
        training_df.count()
        fit_jobs = [partial(fit_subforest, *args) for args in enumerate(tree_counts)]
        subforests = run_concurrently(rows.sparkSession, fit_jobs, max_concurrency)
    finally:
        training_df.unpersist()
    return Forest(
        ids,
        features,
        subforests,
        [num_trees / settings.trees for num_trees in tree_counts],
    )


class _LazyForestModel(RandomForestRegressionModel):
    """Random forest model that creates the Python wrappers for its trees lazily.

    PySpark evaluates every cached property when it lists a model's params, and wrapping the trees
    takes about as long as training them.
    """

    @property
    def trees(self) -> list:
        """The trees in this subforest."""
        return super().trees


class _GroveRegressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def _prepare_training_data(
    rows: DataFrame, ids: Sequence[str], features: Sequence[str], partitions: int
) -> DataFrame:
    """Partition and sort the rows deterministically, and add the feature vector.

    Bootstrap sampling depends on row position, so this makes the forest reproducible across runs
    and clusters, even when a lost partition is recomputed. Sorting by feature also improves CPU
    cache locality, because similar rows reach the same tree nodes.
    """
    sort_keys = [expr(f"float({feature})") for feature in features]
    return (
        rows.repartition(partitions, *ids)
        .sortWithinPartitions(*sort_keys, *ids)
        .withColumn("_features", array_to_vector(expr(f"array({', '.join(features)})")))
    )
