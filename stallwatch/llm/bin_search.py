"""Bin packing for one pool of items: best-fit decreasing, refined by exchange-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_local_search(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each item's bin once no exchange among underfull bins raises the sum of squared loads.

    An exchange is a single-item move, a one-for-one swap or a two-for-one swap. The objective rises
    when load shifts to a fuller bin, which concentrates free space in fewer bins until they empty.
    """
    packing = _PackingState(lengths, bins, capacity)
    while packing.sweep():
        pass
    return packing.homes[: len(lengths)]


class _PackingState:
    """Item-to-bin assignments. Each bin has a fixed zero-length dummy item, so moves are swaps."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.capacity = capacity
        self.items = len(lengths)
        self.fills = np.bincount(bins, lengths).astype(np.int64)
        self.lengths = np.concatenate([lengths, np.zeros_like(self.fills)])
        self.homes = np.concatenate([bins, np.arange(len(self.fills))])

    def sweep(self) -> bool:
        """Improve each underfull bin, fullest first, and return whether anything changed."""
        changed = False
        movable_items = np.argsort(self.lengths, kind="stable")
        for bin_id in np.argsort(-self.fills, kind="stable").tolist():
            while 0 < self.fills[bin_id] < self.capacity:
                loads = self.fills[self.homes[movable_items]]
                movable_items = movable_items[(loads > 0) & (loads < self.capacity)]
                if not self._make_best_exchange(bin_id, movable_items):
                    break
                changed = True
        return changed

    def _make_best_exchange(self, bin_id: int, movable_items: np.ndarray) -> bool:
        """Swap up to two items in ``bin_id`` for one in another bin if the objective improves."""
        in_bin = self.homes[movable_items] == bin_id
        other_items = movable_items[~in_bin]
        if not len(other_items):
            return False
        subsets_by_size = self._offers(movable_items[in_bin])
        sizes = np.array(sorted(subsets_by_size))
        incoming_sizes = self.lengths[other_items]
        other_loads = self.fills[self.homes[other_items]]
        free_space = self.capacity - self.fills[bin_id]
        other_free_space = self.capacity - other_loads

        # The gain is convex in the load delta, so only try the smallest and largest feasible sizes.
        min_idx = np.minimum(
            np.searchsorted(sizes, incoming_sizes - free_space), len(sizes) - 1
        )
        max_idx = np.searchsorted(sizes, incoming_sizes + other_free_space, "right") - 1
        outgoing_sizes = sizes[np.stack([min_idx, max_idx])]
        deltas = incoming_sizes - outgoing_sizes
        is_feasible = (deltas <= free_space) & (-deltas <= other_free_space)
        gains = deltas * (self.fills[bin_id] - other_loads + deltas) * is_feasible
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx] <= 0:
            return False

        item = other_items[best_idx[1]]
        other_bin = self.homes[item]
        self.homes[subsets_by_size[outgoing_sizes[best_idx]]] = other_bin
        if item < self.items:
            self.homes[item] = bin_id
        self.fills[bin_id] += deltas[best_idx]
        self.fills[other_bin] -= deltas[best_idx]
        return True

    def _offers(self, bin_items: np.ndarray) -> dict[int, list[int]]:
        """Map each achievable total length to a subset of up to two of the sorted ``bin_items``."""
        bin_items = bin_items[bin_items < self.items]
        lengths = self.lengths[bin_items].tolist()
        # Keep at most two items per length, since a third cannot produce a new total.
        candidates = [
            (length, item)
            for i, (length, item) in enumerate(
                zip(lengths, bin_items.tolist(), strict=True)
            )
            if i < 2 or lengths[i - 2] != length
        ]
        pairs = {
            a + b: [first, second]
            for (a, first), (b, second) in combinations(candidates, 2)
        }
        return pairs | {length: [item] for length, item in candidates} | {0: []}
