"""NumPy routines for k-means."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Squared distances below this threshold are treated as floating-point error.
SAME_POINT_TOLERANCE = 1e-18
_SEED_CANDIDATES = 4


def race(
    batches: Iterator[pa.RecordBatch], chosen: np.ndarray, winners: int
) -> Iterator[pa.RecordBatch]:
    """Sample up to ``winners`` points per batch, weighted by squared distance from ``chosen``.

    Each point's sampling key, ``finish``, is its exponential variate ``wait`` divided by its
    weight. Keeping the smallest keys gives a weighted sample without replacement.
    """
    for batch in filter(len, batches):
        points = _to_matrix(batch["point"])
        weights = np.ones(len(points))
        if len(chosen):
            weights = np.square(
                points - chosen[_find_nearest_centres(points, chosen)]
            ).sum(axis=1)
        eligible_idx = np.flatnonzero(weights > SAME_POINT_TOLERANCE)
        sampling_keys = batch["wait"].to_numpy()[eligible_idx] / weights[eligible_idx]
        top_idx = np.argsort(sampling_keys)[:winners]
        yield pa.record_batch(
            {
                "finish": sampling_keys[top_idx],
                "point": batch["point"].take(eligible_idx[top_idx]),
            }
        )


def sum_clusters(
    batches: Iterator[pa.RecordBatch], centres: Mapping[tuple[int, int], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch into per-cluster size, sum and cost, plus each run's farthest point."""
    for batch in filter(len, batches):
        points = _to_matrix(batch["point"])
        partial_sums = []
        for (k, run_id), run_centres in centres.items():
            labels = _find_nearest_centres(points, run_centres)
            distances = np.square(points - run_centres[labels]).sum(axis=1)
            sizes, totals = _sum_by_cluster(
                points, np.ones(len(points), np.int64), labels, len(run_centres)
            )
            costs = np.bincount(labels, distances, len(run_centres))
            farthest = {"reach": distances.max(), "outlier": points[distances.argmax()]}
            partial_sums += [
                {
                    "k": k,
                    "start": run_id,
                    "cluster": c,
                    "size": sizes[c],
                    "total": totals[c],
                }
                | {"cost": costs[c], **farthest}
                for c in np.flatnonzero(sizes)
            ]
        yield pa.RecordBatch.from_pylist(partial_sums)


def cluster_candidates(
    candidates: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iterations: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit up to ``k`` centres to ``candidates``, weighted by the row counts in ``weights``."""
    centres = _seed_kmeans_plus_plus(candidates, weights, k, rng)
    for _ in range(max_iterations):
        sizes, totals = _sum_by_cluster(
            candidates,
            weights,
            _find_nearest_centres(candidates, centres),
            len(centres),
        )
        previous_centres = centres
        centres = totals[sizes > 0] / sizes[sizes > 0, None]
        if np.array_equal(centres, previous_centres):
            break
    return centres


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - points @ (2 * centres.T)).argmin(axis=1)


def _sum_by_cluster(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = [np.bincount(labels, column * weights, k) for column in points.T]
    return np.bincount(labels, weights, k).astype(np.int64), np.column_stack(sums)


def _seed_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Returns fewer than ``k`` centres if there are too few distinct points.
    """
    seeds = [rng.choice(points, p=weights / weights.sum())]
    distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < k and distances.max() > SAME_POINT_TOLERANCE:
        probabilities = weights * distances / (weights @ distances)
        candidates = rng.choice(points, _SEED_CANDIDATES, p=probabilities)
        new_distances = np.minimum(
            distances, np.square(points - candidates[:, None]).sum(axis=2)
        )
        best_idx = (new_distances @ weights).argmin()
        seeds.append(candidates[best_idx])
        distances = new_distances[best_idx]
    return np.array(seeds)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
