"""Test the correctness and computational cost of per-shard random forest histograms."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stallwatch.operators import forest_tasks

ROWS, SHARD, SEED = 5003, 2, 42


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    monkeypatch.setattr(forest_tasks, "_CHUNK_ROWS", 300)


def make_sparse_binned_data(max_bins):
    """Return labels and bin indices for one dense feature and five near-constant features."""
    rng = np.random.default_rng(0)
    bins = rng.integers(max_bins, size=(6, ROWS))
    for feature in range(1, 6):
        bins[feature, rng.random(ROWS) < 0.97] = feature
    return rng.integers(100, size=ROWS).astype(float), bins


def compute_histograms(labels, bins, tree_ids, levels, means, max_bins):
    input_batch = pa.record_batch(
        [np.full(ROWS, SHARD), labels, *bins], names=list("nlabcdef")
    )
    [shard] = forest_tasks.pack(
        [input_batch[:999], input_batch[999:]], [np.arange(max_bins - 1) + 0.5] * 6
    )
    task_batch = pa.record_batch(
        [*shard.columns, pa.array([tree_ids])], [*shard.schema.names, "trees"]
    )
    for batch in forest_tasks.tally([task_batch], levels, means, max_bins, SEED):
        [row] = batch.to_pylist()
        nonempty_mask = np.unpackbits(np.frombuffer(row["filled"], np.uint8)).view(bool)
        histogram = np.zeros(len(nonempty_mask), complex)
        histogram[nonempty_mask] = np.frombuffer(row["cells"], np.complex64)
        yield histogram.reshape(len(bins), -1, max_bins)


def compute_bootstrap_weights(tree_id):
    draws = np.random.default_rng([SEED, tree_id, SHARD]).integers(
        2**16, size=ROWS, dtype=np.uint16
    )
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    return np.searchsorted(poisson_cdf, (draws + 0.5) / 2**16)


@pytest.mark.parametrize(
    ("depth", "max_bins"), [(0, 8), (3, 256), (7, 8), (8, 8), (11, 8)]
)
def test_histograms_match_naive_tree_traversal(depth, max_bins):
    labels, bins = make_sparse_binned_data(max_bins)
    rng = np.random.default_rng(depth)
    levels = [
        (
            rng.integers(6, size=shape),
            rng.integers(max_bins, size=shape, dtype=np.uint8),
        )
        for shape in ((4, 2**level) for level in range(depth))
    ]
    means = rng.integers(100, size=(4, 2**depth)).astype(float)
    tree_ids = [1, 3]

    histograms = compute_histograms(labels, bins, tree_ids, levels, means, max_bins)
    for tree_id, histogram in zip(tree_ids, histograms, strict=True):
        nodes = np.zeros(ROWS, int)
        for features, thresholds in levels:
            nodes = 2 * nodes + (
                bins[features[tree_id, nodes], np.arange(ROWS)]
                > thresholds[tree_id, nodes]
            )
        weighted_stats = compute_bootstrap_weights(tree_id) * (
            1 + 1j * (labels - means[tree_id, nodes])
        )
        expected = np.zeros((6, 2**depth, max_bins), complex)
        for feature, feature_bins in enumerate(bins):
            np.add.at(expected[feature], (nodes, feature_bins), weighted_stats)
        assert np.array_equal(histogram, expected)


def test_sparse_features_skip_per_row_accumulation(monkeypatch):
    labels, bins = make_sparse_binned_data(8)
    weights = compute_bootstrap_weights(0)
    original_add = np.add
    update_counts = []

    def add_and_count(array, indices, values):
        update_counts.append(len(indices))
        original_add.at(array, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=add_and_count))
        [histogram] = compute_histograms(labels, bins, [0], [], np.zeros((1, 1)), 8)
    assert (histogram.real.sum(axis=(1, 2)) == weights.sum()).all()
    assert 0 < sum(update_counts) < np.count_nonzero(weights) * len(bins) / 2
