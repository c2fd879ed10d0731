"""A random forest regressor for large tables, trained level by level from per-shard histograms.

Rows are shuffled and binned once. At each level, a task builds one shard's histograms for a group
of trees, the histograms are shuffled by tree, and only the chosen splits are collected. Parallelism
scales with shards times trees, so shards can be large, which keeps the number of histograms low.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, number_array
from stallwatch.operators.forest_tasks import (
    TreeLevel,
    choose_splits,
    pack,
    make_predictor,
    tally,
)
from stallwatch.operators.stacking import union_all

if TYPE_CHECKING:
    from stallwatch.operators.forest import ForestSettings

# A bin index must fit in one byte, and a histogram allocates space for every node of a level.
MAX_BINS = 256
MAX_DEPTH = 12

_ROWS_PER_SHARD = 1_000_000
_MIN_SHARDS = 2
_MAX_TREES_PER_TASK = 50
_TASKS_PER_CORE = 2
# As in MLlib, bin edges are computed from a fixed-size sample. The trees are trained on all rows.
_BIN_EDGE_SAMPLE_SIZE = 50_000
_SHARD_SCHEMA = "shard bigint, places binary, labels binary, bins binary"


@dataclass(frozen=True)
class ShardedForest:
    """A fitted forest whose ``features`` are SQL expressions.

    Attributes:
        edges: The bin edges of each feature.
        means: The prediction, indexed by tree and leaf.
        gains: The reduction in squared error, indexed by tree and feature.
    """

    features: Sequence[str]
    edges: Sequence[np.ndarray]
    levels: Sequence[TreeLevel]
    means: np.ndarray
    gains: np.ndarray

    def importances(self) -> np.ndarray:
        """Return each feature's mean share of a tree's gain, or all zeros if no tree has a split."""
        total = sum(gains / (gains.sum() or 1) for gains in self.gains)
        return total / (total.sum() or 1)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, averaged over all trees."""
        predict_udf = arrow_udf(
            make_predictor(self.edges, self.levels, self.means), "double"
        )
        feature_cols = (expr(f"double({feature})") for feature in self.features)
        return rows.withColumn("prediction", predict_udf(*feature_cols))


def fit_sharded_forest(
    rows: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
) -> ShardedForest:
    """Train each tree on its own bootstrap sample of ``rows``, a materialized table without nulls."""
    row_count = rows.count()
    input_exprs = fields(
        **{f"_{i}": f"double({sql})" for i, sql in enumerate([label, *features])}
    )
    sample_df = rows.filter(
        pmod(xxhash64(*ids, lit(settings.seed)), row_count) < _BIN_EDGE_SAMPLE_SIZE
    )
    labels, *columns = (
        column.to_numpy()
        for column in sample_df.selectExpr(*input_exprs).toArrow().columns
    )
    edges = [_compute_bin_edges(column, settings.max_bins) for column in columns]

    # Bootstrap sampling depends on a row's position in its shard, which is the same on any cluster.
    shard_count = max(_MIN_SHARDS, math.ceil(row_count / _ROWS_PER_SHARD))
    shards_df = materialize(
        rows.repartition(shard_count, *ids)
        .sortWithinPartitions(*ids)
        .selectExpr("spark_partition_id() AS shard", *input_exprs)
        .mapInArrow(partial(pack, edges=edges), _SHARD_SCHEMA)
    )
    trees = np.arange(settings.trees)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_df = union_all(
        shards_df.selectExpr("*", *fields(trees=number_array(tree_group, "int")))
        for tree_group in _group_trees(trees, shard_count, cores)
    )

    levels: list[TreeLevel] = []
    means = np.full((len(trees), 1), np.median(labels))
    gains = np.zeros((len(trees), len(features)))
    for _ in range(settings.max_depth):
        feature, split_bin, gain, *mean_deltas = _find_level_splits(
            tasks_df, levels, means, len(features), settings
        )
        levels.append((feature.astype(np.int32), split_bin.astype(np.uint8)))
        means = (means[..., None] + np.stack(mean_deltas, axis=2)).reshape(
            len(trees), -1
        )
        np.add.at(gains, (trees[:, None], feature.astype(int)), gain)
        if not gain.any():
            break
    return ShardedForest(features, edges, levels, means, gains)


def _group_trees(trees: np.ndarray, shard_count: int, cores: int) -> list[np.ndarray]:
    """Split the trees into the fewest groups that keep all cores busy.

    Fewer groups are cheaper because each one reads and prepares every shard again.
    """
    group_count = max(
        len(trees) / _MAX_TREES_PER_TASK, _TASKS_PER_CORE * cores / shard_count
    )
    return np.array_split(trees, min(len(trees), math.ceil(group_count)))


def _find_level_splits(
    tasks_df: DataFrame,
    levels: Sequence[TreeLevel],
    means: np.ndarray,
    feature_count: int,
    settings: ForestSettings,
) -> np.ndarray:
    """Find the best split of every node in the level below ``levels``.

    Returns:
        The feature, split bin, gain and both children's mean deltas, each indexed by tree and node.
    """
    tree_count, node_count = means.shape
    bins = settings.max_bins
    build_histograms = partial(
        tally, levels=levels, means=means, max_bins=bins, seed=settings.seed
    )
    select_splits = partial(
        choose_splits,
        shape=(feature_count, node_count, bins),
        min_leaf_rows=settings.min_leaf_rows,
    )
    splits_by_tree = dict(
        tasks_df.mapInArrow(
            build_histograms, "tree bigint, shard bigint, filled binary, cells binary"
        )
        .repartition("tree")
        .sortWithinPartitions("tree", "shard")
        .mapInArrow(select_splits, "tree bigint, splits binary")
        .collect()
    )
    splits = [
        np.frombuffer(splits_by_tree[tree]).reshape(-1, node_count)
        for tree in range(tree_count)
    ]
    return np.stack(splits, axis=1)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints that split ``values`` into equal-frequency bins.

    Weights are capped so that a frequent value occupies only one bin.
    """
    distinct, weights = np.unique(values, return_counts=True)
    bin_starts = np.arange(1, len(distinct))
    if len(distinct) > bins:
        for _ in range(bins):
            weights = np.minimum(weights, weights.sum() / bins)
        targets = np.arange(1, bins) / bins * weights.sum()
        bin_starts = np.searchsorted(weights.cumsum() - weights / 2, targets).clip(
            1, len(distinct) - 1
        )
    return np.unique((distinct[bin_starts - 1] + distinct[bin_starts]) / 2)
