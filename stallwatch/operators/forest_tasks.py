"""NumPy kernels for histogram-based random forest training and prediction.

Trees are perfect binary trees: node i of one level has children 2i and 2i + 1 in the next. A row
goes right if its bin for the node's split feature exceeds the node's threshold. A node that does
not split uses the last bin as its threshold.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Split features and thresholds of one level, each indexed by (tree, node).
TreeLevel = tuple[np.ndarray, np.ndarray]

# Sized so that a chunk and its derived arrays fit in the CPU cache.
_CHUNK_ROWS = 2**15
_SAMPLING_RESOLUTION = 2**16
# Bitmaps cost one bit per row per node. At deeper levels, a per-row node lookup is cheaper.
_BITMAP_LEVELS = 7


def pack(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack one shard's (shard ID, label, features) rows into a single row of labels and bins.

    Rows are sorted by which of their features fall in the most frequent bin, so that many features
    are constant within a chunk. The ``places`` column holds each row's original index.
    """
    shard_id, labels, bins = None, [], []
    for batch in filter(len, batches):
        shard_col, label_col, *feature_cols = batch.columns
        shard_id = shard_col[0].as_py()
        labels.append(label_col.to_numpy())
        bins.append(_bin_features(feature_cols, edges))
    if labels:
        labels, bins = np.hstack(labels), np.hstack(bins)
        is_mode = [column == np.bincount(column).argmax() for column in bins]
        row_indices = np.lexsort(sorted(is_mode, key=np.count_nonzero))
        yield _to_record_batch(
            shard=shard_id,
            places=row_indices.astype(np.int32).tobytes(),
            labels=labels[row_indices].tobytes(),
            bins=_take_unchecked(bins, row_indices).tobytes(),
        )


def tally(
    batches: Iterator[pa.RecordBatch],
    levels: Sequence[TreeLevel],
    means: np.ndarray,
    max_bins: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the next level's sparse histogram for each shard and each of its ``trees``.

    Each cell is a complex number for one (feature, node, bin). The real part is the sum of bootstrap
    weights. The imaginary part is the weighted sum of residuals (label minus node mean), for which
    single precision is sufficient.
    """
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    weight_lookup = np.searchsorted(
        poisson_cdf * _SAMPLING_RESOLUTION, np.arange(_SAMPLING_RESOLUTION) + 0.5
    ).astype("u1")
    min_in_bag_draw = int(weight_lookup.searchsorted(1))
    for row in _rows(batches):
        shard_id = row["shard"].as_py()
        trees = row["trees"].as_py()
        labels = np.frombuffer(row["labels"].as_buffer())
        row_indices = np.frombuffer(row["places"].as_buffer(), np.int32).astype(np.intp)
        bins = np.frombuffer(row["bins"].as_buffer(), np.uint8).reshape(-1, len(labels))
        splits, split_ids = _index_upper_splits(levels, trees, (len(bins), max_bins))
        spans = (
            slice(start, start + _CHUNK_ROWS)
            for start in range(0, len(labels), _CHUNK_ROWS)
        )
        chunks = [
            _ShardChunk(row_indices[span], labels[span], bins[:, span], splits)
            for span in spans
        ]
        for tree in trees:
            # Use the same seed at every level so that a tree keeps its bootstrap sample.
            rng = np.random.PCG64([seed, tree, shard_id])
            draws = rng.random_raw(math.ceil(len(labels) / 4)).view(np.uint16)
            upper_split_ids = [level[tree] for level in split_ids]
            lower_levels = levels[len(split_ids) :]
            histogram = np.zeros((len(bins), means.shape[1], max_bins), complex)
            for chunk in chunks:
                chunk_draws = _take_unchecked(draws, chunk.places)
                in_bag = np.flatnonzero(chunk_draws >= min_in_bag_draw)
                nodes = _take_unchecked(
                    _route_with_bitmaps(chunk.bitmaps, upper_split_ids), in_bag
                ).astype(np.intp)
                _descend_levels(nodes, chunk.bins, in_bag, lower_levels, tree)
                weights = _take_unchecked(
                    weight_lookup, _take_unchecked(chunk_draws, in_bag)
                ).astype(float)
                row_stats = weights.astype(complex)
                row_stats.imag = weights * (
                    _take_unchecked(chunk.labels, in_bag)
                    - _take_unchecked(means[tree], nodes)
                )
                chunk.add_to(histogram, in_bag, nodes, row_stats)
            is_nonempty = histogram.real > 0
            yield _to_record_batch(
                tree=tree,
                shard=shard_id,
                filled=np.packbits(is_nonempty).tobytes(),
                cells=histogram[is_nonempty].astype(np.complex64).tobytes(),
            )


def choose_splits(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int], min_leaf_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge the per-shard histograms from ``tally`` and find the best split for every node.

    ``batches`` must be sorted by tree. ``shape`` is the number of features, nodes and bins.
    """
    for tree, rows in groupby(_rows(batches), lambda row: row["tree"].as_py()):
        histogram = np.zeros(math.prod(shape), complex)
        for row in rows:
            packed_mask = np.frombuffer(row["filled"].as_buffer(), np.uint8)
            is_nonempty = np.unpackbits(packed_mask, count=len(histogram)).view(bool)
            histogram[is_nonempty] += np.frombuffer(
                row["cells"].as_buffer(), np.complex64
            )
        yield _to_record_batch(
            tree=tree,
            splits=_find_best_splits(histogram.reshape(shape), min_leaf_rows).tobytes(),
        )


def make_predictor(
    edges: Sequence[np.ndarray], levels: Sequence[TreeLevel], means: np.ndarray
) -> Callable[..., pa.Array]:
    """Return a function that maps feature columns to each row's mean leaf value across trees."""

    def predict(*features: pa.Array) -> pa.Array:
        bins = _bin_features(features, edges)
        predictions = (
            leaves[_route_rows(bins, levels, tree)] for tree, leaves in enumerate(means)
        )
        return pa.array(sum(predictions) / len(means))

    return predict


class _ShardChunk:
    """Contiguous rows of a shard, with precomputed data shared by all trees in a task.

    Attributes:
        bitmaps: For each (feature, threshold) pair in ``splits``, a bitmap of the rows that go right.
    """

    def __init__(
        self,
        places: np.ndarray,
        labels: np.ndarray,
        bins: np.ndarray,
        splits: np.ndarray,
    ) -> None:
        self.places = places
        self.labels = labels
        self.bins = bins.copy()
        self.bitmaps = np.empty((len(splits), math.ceil(len(labels) / 8)), np.uint8)
        for split_id, (feature, threshold) in enumerate(splits.tolist()):
            self.bitmaps[split_id] = np.packbits(bins[feature] > threshold)
        is_varying = np.ptp(bins, axis=1) > 0
        self._varying = np.flatnonzero(is_varying).tolist()
        self._constant = np.flatnonzero(~is_varying)

    def add_to(
        self,
        cells: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        row_stats: np.ndarray,
    ) -> None:
        """Add the ``row_stats`` of ``rows`` to histogram ``cells``, indexed by (feature, node, bin)."""
        node_offsets = nodes * cells.shape[2]
        for feature in self._varying:
            cell_indices = node_offsets + _take_unchecked(self.bins[feature], rows)
            np.add.at(cells[feature].ravel(), cell_indices, row_stats)
        if len(self._constant):
            node_totals = np.zeros(cells.shape[1], complex)
            np.add.at(node_totals, nodes, row_stats)
            cells[self._constant, :, self.bins[self._constant, 0]] += node_totals


def _find_best_splits(cells: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return each node's best feature, threshold, gain and left and right mean residuals.

    Gain is the reduction in squared error. Residuals are relative to the node's mean.
    """
    left = cells.transpose(1, 0, 2).cumsum(axis=2)
    right = left[..., -1:] - left
    left_mean, right_mean = (
        side.imag / np.maximum(side.real, 1) for side in (left, right)
    )
    mean_diff = abs(left_mean - right_mean)
    gains = (
        left.real * right.real / np.maximum(left.real + right.real, 1) * mean_diff**2
    )
    is_rounding_error = mean_diff <= 1e-6 * (abs(left_mean) + abs(right_mean))
    gains[is_rounding_error | (np.minimum(left.real, right.real) < min_leaf_rows)] = 0

    num_nodes, _, num_bins = gains.shape
    feature, threshold = np.divmod(
        gains.reshape(num_nodes, -1).argmax(axis=1), num_bins
    )
    gain = gains[np.arange(num_nodes), feature, threshold]
    threshold[gain == 0] = num_bins - 1
    best_index = np.arange(num_nodes), feature, threshold
    return np.stack(
        [feature, threshold, gain, left_mean[best_index], right_mean[best_index]]
    )


def _index_upper_splits(
    levels: Sequence[TreeLevel], trees: Sequence[int], shape: tuple[int, int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Deduplicate the (feature, threshold) pairs in the upper levels of ``trees``.

    Return the distinct pairs and each node's index into them, by level, tree and node. ``shape`` is
    the number of features and bins.
    """
    upper_levels = levels[:_BITMAP_LEVELS]
    is_used = np.zeros(shape, bool)
    for features, thresholds in upper_levels:
        is_used[features[trees], thresholds[trees]] = True
    split_ids = is_used.cumsum().reshape(shape) - 1
    return np.argwhere(is_used), [
        split_ids[features, thresholds] for features, thresholds in upper_levels
    ]


def _route_with_bitmaps(bitmaps: np.ndarray, uses: Sequence[np.ndarray]) -> np.ndarray:
    """Return the node each row reaches. ``uses`` holds the tree's bitmap indices by level and node."""
    num_bytes = bitmaps.shape[1]
    node_masks = np.full((1, num_bytes), 255, np.uint8)
    nodes = np.zeros(8 * num_bytes, np.uint8)
    for depth, split_ids in enumerate(uses, start=1):
        right_masks = bitmaps[split_ids]
        right_masks &= node_masks
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right_masks))
        if depth < len(uses):
            node_masks ^= right_masks
            node_masks = np.concatenate([node_masks, right_masks], axis=1).reshape(
                -1, num_bytes
            )
    return nodes


def _route_rows(bins: np.ndarray, levels: Sequence[TreeLevel], tree: int) -> np.ndarray:
    """Return the node each row reaches after traversing all ``levels`` of ``tree``."""
    nodes = np.zeros(bins.shape[1], np.intp)
    _descend_levels(nodes, bins, np.arange(len(nodes)), levels, tree)
    return nodes


def _descend_levels(
    nodes: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    levels: Sequence[TreeLevel],
    tree: int,
) -> None:
    """Route ``rows`` down through ``levels``, updating ``nodes`` in place."""
    for features, thresholds in levels:
        offsets = features[tree].astype(np.intp) * bins.shape[1]
        goes_right = _take_unchecked(
            bins.ravel(), _take_unchecked(offsets, nodes) + rows
        ) > _take_unchecked(thresholds[tree], nodes)
        nodes += nodes
        nodes += goes_right


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[..., places]`` without NumPy's slow bounds check. Indices must be in range."""
    return values.take(places, axis=-1, mode="wrap")


def _bin_features(
    features: Sequence[pa.Array], edges: Sequence[np.ndarray]
) -> np.ndarray:
    pairs = zip(edges, features, strict=True)
    return np.array(
        [np.searchsorted(bin_edges, column.to_numpy()) for bin_edges, column in pairs],
        np.uint8,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_record_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
