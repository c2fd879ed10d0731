"""Sampling schedule for a data mix: assigns a source block to each slot of each output shard.

The schedule is deterministic given the seed, so any task can compute any shard independently, and
a retried task samples the same blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stallwatch.llm.batches import ragged_range, splitmix64_mix

SLOT_SCHEMA = "shard bigint, slot bigint, source_index bigint, epoch bigint, block bigint, room bigint"
_FEISTEL_ROUNDS = 6
_SHARDS_IN_TURN = 128


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed among the remaining sources until none exceeds its cap.
    """
    weights = np.array(weights, float)
    caps = max_epochs * np.array(sizes, float)
    is_capped = np.zeros(len(caps), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        allocations = (total - caps[is_capped].sum()) * weights / uncapped_weight
        targets = np.where(is_capped, caps, allocations)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses cycle walking: a Feistel network over the next power of four is reapplied to any result
    that is out of range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64_mix(splitmix64_mix(keys[pending] + round_index) ^ right)
                & mask
            )
        values[pending] = (left << shift) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class MixSchedule:
    """A schedule for sampling ``wanted`` tokens from sources containing ``sizes`` tokens."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """The number of blocks in each source."""
        return -(-self.sizes // self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        """The number of blocks to sample from each source."""
        full_epochs, remaining_tokens = np.divmod(
            self.wanted, np.maximum(1, self.sizes)
        )
        return full_epochs * self.blocks - (-remaining_tokens // self.block_tokens)

    @property
    def shards(self) -> int:
        """The number of shards; all but the last are full."""
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards combined, and for ``shard``.

        Each shard samples multinomial counts in proportion to the remaining quotas, so the quotas
        are met exactly. To avoid replaying every preceding shard in each task, large shard ranges
        are bisected first, with a single sample covering the entire lower half.
        """
        low, high = 0, self.shards
        counts = self.quotas
        preceding_counts = np.zeros_like(counts)
        while high - low > 1:
            split = (low + high) // 2 if high - low > _SHARDS_IN_TURN else low + 1
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = _sample_capped_multinomial(
                counts, (split - low) * self.shard_blocks, rng
            )
            if shard < split:
                high, counts = split, lower_counts
            else:
                low = split
                preceding_counts = preceding_counts + lower_counts
                counts = counts - lower_counts
        return preceding_counts, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the block assigned to each slot of ``shard``.

        ``room`` is the source's remaining token budget, capped at the block size. Each epoch visits
        a source's full blocks in its own shuffled order, followed by the trailing partial block.
        """
        preceding_counts, counts = self.source_counts(shard)
        source_indices = np.repeat(np.arange(len(counts)), counts)
        epochs, positions = np.divmod(
            ragged_range(preceding_counts, counts), self.blocks[source_indices]
        )
        source_keys = splitmix64_mix(
            splitmix64_mix(source_indices.astype(np.uint64)) + np.uint64(self.seed)
        )
        epoch_keys = splitmix64_mix(source_keys + epochs.astype(np.uint64))
        num_full_blocks = self.sizes[source_indices] // self.block_tokens
        block_indices = positions.copy()
        is_full = positions < num_full_blocks
        block_indices[is_full] = permute(
            positions[is_full], num_full_blocks[is_full], epoch_keys[is_full]
        )
        remaining_tokens = (
            self.wanted[source_indices]
            - epochs * self.sizes[source_indices]
            - positions * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source_indices), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(source_indices)
                ),
                "source_index": source_indices,
                "epoch": epochs,
                "block": block_indices,
                "room": np.minimum(remaining_tokens, self.block_tokens),
            }
        )


def _sample_capped_multinomial(
    quotas: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``quotas``, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while unfilled_slots := num_slots - counts.sum():
        remaining_quotas = quotas - counts
        counts += np.minimum(
            remaining_quotas,
            rng.multinomial(unfilled_slots, remaining_quotas / remaining_quotas.sum()),
        )
    return counts
