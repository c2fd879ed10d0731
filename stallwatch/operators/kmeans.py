"""Multi-start k-means in which all runs share each pass over the data.

MLlib fits one run at a time, so taking the best of twenty needs twenty times as many scans. Here a
single pass advances every run for every requested cluster count: tasks pre-aggregate their rows
into per-cluster sums, and only those sums are shuffled.

The runs also share their initialisation (Bahmani et al., "Scalable k-means++", 2012). A few passes
sample candidates from all rows, with probability proportional to the squared distance from earlier
candidates, so rare outliers are found regardless of table size. Every row is then aggregated into
its nearest candidate, and each run clusters these weighted means to get its initial centres.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row

from stallwatch.functions import difference, dot, fields, measures, number_array
from stallwatch.operators import kmeans_tasks

RunKey = tuple[int, int]


@dataclass(frozen=True)
class KMeansSettings:
    """Initialisation and convergence settings for k-means.

    Attributes:
        tolerance: A run has converged once the sum of its squared centre shifts is at most this
            value. The default suits standardised features.
        seeding_rounds: Number of passes that sample candidates for the initial centres.
        oversampling: Number of candidates sampled per pass for each requested cluster.
    """

    starts: int = 20
    max_iterations: int = 300
    seed: int = 42
    tolerance: float = 1e-4
    seeding_rounds: int = 4
    oversampling: int = 32


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering.

    Rows are assigned to the nearest of ``centres``; ``means`` holds the mean of each cluster.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def k(self) -> int:
        """The number of clusters, all of which are non-empty."""
        return len(self.sizes)

    @property
    def total_scatter(self) -> float:
        """The total sum of squares, i.e. the cost of assigning all rows to one cluster."""
        overall_mean = np.average(self.means, axis=0, weights=self.sizes)
        return self.cost + float(
            self.sizes @ np.square(self.means - overall_mean).sum(axis=1)
        )

    def assign(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``cluster_id`` and the ``squared_distance`` to that cluster's mean."""

        def squared_distances_sql(targets: np.ndarray) -> str:
            targets_sql = ", ".join(
                number_array(target, "double") for target in targets
            )
            diffs_sql = f"transform(array({targets_sql}), target -> {difference('_point', 'target')})"
            return f"transform({diffs_sql}, gap -> {dot('gap', 'gap')})"

        return rows.selectExpr(
            "*",
            *fields(
                _point=f"array({', '.join(features)})",
                _distances=squared_distances_sql(self.centres),
                cluster_id="int(array_position(_distances, array_min(_distances))) - 1",
                squared_distance=f"{squared_distances_sql(self.means)}[cluster_id]",
            ),
        ).drop("_point", "_distances")


def fit_kmeans(
    rows: DataFrame,
    id_column: str,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering found for each of ``cluster_counts``.

    The result is empty if ``rows`` is empty. A clustering has fewer clusters than requested only
    if there are too few distinct points. Clusters are numbered by their mean of the first feature.
    ``rows`` is scanned once per iteration, so it should be a materialised table or a simple
    projection of one.
    """
    points_df = rows.selectExpr(
        *fields(id=id_column, point=f"array({', '.join(features)})")
    )
    active_runs = _initialize_centres(
        points_df, len(features), cluster_counts, settings
    )
    best_by_k: dict[int, Clustering] = {}
    for iterations_left in reversed(range(settings.max_iterations)):
        if not active_runs:
            break
        cluster_stats = _aggregate_clusters(points_df, active_runs, len(features))
        previous_runs, active_runs = active_runs, {}
        for (k, run_id), centres in sorted(previous_runs.items()):
            clustering, next_centres = _update_centres(
                centres, cluster_stats[k, run_id], k
            )
            if iterations_left and not _has_converged(
                clustering, next_centres, settings.tolerance
            ):
                active_runs[k, run_id] = next_centres
            elif k not in best_by_k or clustering.cost < best_by_k[k].cost:
                best_by_k[k] = clustering
    return best_by_k


def _initialize_centres(
    points_df: DataFrame,
    num_features: int,
    cluster_counts: Sequence[int],
    settings: KMeansSettings,
) -> dict[RunKey, np.ndarray]:
    """Initialise every run's centres from all rows, using deterministic hash-based sampling."""
    candidates = np.empty((0, num_features))
    sample_size = settings.oversampling * max(cluster_counts, default=0)
    for round_idx in range(settings.seeding_rounds):
        uniform_sql = f"(shiftrightunsigned(xxhash64(id, {round_idx}, {settings.seed}), 12) + 0.5D) / {2**52}"
        batch_samples_df = points_df.selectExpr(
            "point", *fields(wait=f"-ln({uniform_sql})")
        ).mapInArrow(
            partial(kmeans_tasks.race, chosen=candidates, winners=sample_size),
            "finish double, point array<double>",
        )
        sampled_rows = (
            batch_samples_df.orderBy("finish", "point").limit(sample_size).collect()
        )
        candidates = np.vstack([candidates, *(row.point for row in sampled_rows)])
        if len(sampled_rows) < sample_size:
            break
    if not len(candidates):
        return {}

    candidate_stats = _aggregate_clusters(
        points_df, {(0, 0): candidates}, num_features
    )[0, 0]
    summary, _ = _update_centres(candidates, candidate_stats, len(candidate_stats))
    return {
        (k, run_id): kmeans_tasks.cluster_candidates(
            summary.means,
            summary.sizes,
            k,
            settings.max_iterations,
            np.random.default_rng([settings.seed, run_id, k]),
        )
        for k in cluster_counts
        for run_id in range(settings.starts)
    }


def _aggregate_clusters(
    points_df: DataFrame, centres: Mapping[RunKey, np.ndarray], num_features: int
) -> dict[RunKey, list[Row]]:
    """Compute one row of statistics for each cluster of each run, in a single pass."""
    partial_sums_df = points_df.select("point").mapInArrow(
        partial(kmeans_tasks.sum_clusters, centres=dict(centres)),
        "k bigint, start bigint, cluster bigint, size bigint, total array<double>, cost double,"
        " reach double, outlier array<double>",
    )
    sums_df = partial_sums_df.groupBy("k", "start", "cluster").agg(
        *measures(
            size="sum(size)",
            total=f"array({', '.join(f'sum(total[{i}])' for i in range(num_features))})",
            cost="sum(cost)",
            farthest="max(struct(reach, outlier))",
        )
    )
    stats_by_run = defaultdict(list)
    for row in sums_df.collect():
        stats_by_run[row.k, row.start].append(row)
    return stats_by_run


def _update_centres(
    centres: np.ndarray, clusters: list[Row], k: int
) -> tuple[Clustering, np.ndarray]:
    """Return the current iteration's clustering and the centres for the next iteration."""
    clusters = sorted(
        clusters, key=lambda row: [round(x / row.size, 9) for x in row.total]
    )
    sizes = np.array([row.size for row in clusters])
    means = np.array([row.total for row in clusters]) / sizes[:, None]
    used_centres = centres[[row.cluster for row in clusters]]
    cost = sum(row.cost for row in clusters) - sizes @ np.square(
        means - used_centres
    ).sum(axis=1)
    clustering = Clustering(used_centres, means, sizes, max(0.0, float(cost)))

    # Reseed a missing or empty cluster at the point farthest from its assigned centre.
    max_distance, farthest_point = max(row.farthest for row in clusters)
    if len(clusters) < k and max_distance > kmeans_tasks.SAME_POINT_TOLERANCE:
        return clustering, np.vstack([means, farthest_point])
    return clustering, means


def _has_converged(
    clustering: Clustering, next_centres: np.ndarray, tolerance: float
) -> bool:
    has_same_k = len(next_centres) == clustering.k
    return (
        has_same_k and np.square(next_centres - clustering.centres).sum() <= tolerance
    )
