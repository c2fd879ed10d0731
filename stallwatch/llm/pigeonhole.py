"""Find all pairs of 64-bit codes within a Hamming distance using the general pigeonhole principle.

Split the bits into m partitions and assign thresholds of -1 or more that sum to d - m + 1. Any
code within distance d of a query is then within the threshold in at least one partition (Qin et
al., "GPH: Similarity search in Hamming space", 2018). Each code can therefore use its own
thresholds, skipping partitions with many candidates and probing a larger radius in those with few.
Correlated bits are grouped together, which confines their skew to a partition that can be skipped.
Selectivity estimates affect only the cost of the search, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize, materialize_with_metrics
from stallwatch.functions import fields, measures
from stallwatch.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    ragged_range,
    slice_by_budget,
)
from stallwatch.llm.components import EDGE_SCHEMA, build_spanning_edges
from stallwatch.llm.tables import sum_counts
from stallwatch.operators.joins import skew_aware_lookup_join

CODE_BITS = 64
# Candidate counts per partition are estimated from exact histograms of segments up to this width.
_SEGMENT_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_PAIRS_PER_BATCH = 2**20


def find_hamming_edges(
    codes: DataFrame, max_distance: int, tile_codes: int = 512
) -> DataFrame:
    """Return edges spanning the connected components of ``node`` values within ``max_distance``.

    Values are deduplicated first. An index cell with more than ``tile_codes`` stored or probing
    codes is split into tiles that are verified independently. Each task emits only a spanning
    forest of its verified pairs, which preserves the components exactly.
    """
    if not 0 <= max_distance < CODE_BITS:
        raise ValueError(f"The distance must be from 0 to {CODE_BITS - 1}.")
    distinct_df, metrics = materialize_with_metrics(
        codes.select("node").distinct(), codes="count(*)"
    )
    plan = plan_search(distinct_df, metrics["codes"], max_distance)
    entries_df = materialize(
        distinct_df.mapInArrow(plan.entries, "cell bigint, node bigint, probe boolean")
    )
    tiles_df = _group_into_tiles(entries_df, tile_codes)
    return materialize(
        tiles_df.mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
        )
    )


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions split into segments, with a distance histogram per segment.

    ``nearness[s][v, d]`` is the fraction of codes whose segment ``s`` is at Hamming distance ``d``
    from ``v``.
    """

    segments: Sequence[np.ndarray]
    nearness: Sequence[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """A single-bit mask for each position in the partition."""
        return [
            1 << position for segment in self.segments for position in segment.tolist()
        ]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        bit_combinations = (
            combinations(self.bits, num_flips) for num_flips in range(threshold + 1)
        )
        return np.array(
            [sum(bits) for masks in bit_combinations for bits in masks], np.uint64
        )

    def shares_within(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the fraction of all codes that a probe matches, for each code and threshold."""
        num_thresholds = self.nearness[0].shape[1]
        distance_pmf = np.eye(1, num_thresholds).repeat(len(codes), axis=0)
        for segment, histogram in zip(self.segments, self.nearness, strict=True):
            segment_pmf = histogram[_extract_bits(codes, segment)]
            convolved = [
                (distance_pmf[:, : d + 1] * segment_pmf[:, d::-1]).sum(axis=1)
                for d in range(num_thresholds)
            ]
            distance_pmf = np.stack(convolved, axis=1)
        return distance_pmf.cumsum(axis=1)


@dataclass(frozen=True)
class SearchPlan:
    """A plan for indexing and probing ``total`` distinct codes."""

    partitions: Sequence[BitPartition]
    total: int
    max_distance: int

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the threshold per partition and code that minimises the estimated search cost."""
        costs = []
        for partition in self.partitions:
            masks_per_distance = [
                math.comb(len(partition.bits), d) for d in range(self.max_distance + 1)
            ]
            probe_counts = np.cumsum(masks_per_distance, dtype=float)
            costs.append(
                self.total * partition.shares_within(codes) + _PROBE_COST * probe_counts
            )
        return allocate_thresholds(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an entry for every cell that a code is indexed in or probes."""
        for batch in filter(len, batches):
            codes = _get_unsigned_codes(batch)
            for partition, thresholds in zip(
                self.partitions, self.thresholds(codes), strict=True
            ):
                yield from _enumerate_cells(codes, partition, 0, probe=False)
                for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                    yield from _enumerate_cells(
                        codes[thresholds == threshold], partition, threshold, True
                    )


def plan_search(codes: DataFrame, num_codes: int, max_distance: int) -> SearchPlan:
    """Profile the ``num_codes`` distinct ``codes`` in two passes and partition their bits."""
    # Partitions about log2(num_codes) bits wide keep false positives per cell low.
    num_partitions = min(
        max_distance + 1, max(2, round(CODE_BITS / math.log2(max(num_codes, 2))))
    )
    cooccurrence = sum_counts(codes, _count_bit_pairs, CODE_BITS * CODE_BITS).reshape(
        CODE_BITS, CODE_BITS
    )
    groups = [
        np.array_split(group, math.ceil(len(group) / _SEGMENT_BITS))
        for group in group_correlated_bits(
            cooccurrence / max(1, num_codes), num_partitions
        )
    ]
    segments = [segment for group in groups for segment in group]

    def count_segment_values(batch: pa.RecordBatch) -> np.ndarray:
        segment_values = (
            _extract_bits(_get_unsigned_codes(batch), segment) for segment in segments
        )
        return np.concatenate(
            [
                np.bincount(values, minlength=2**_SEGMENT_BITS)
                for values in segment_values
            ]
        )

    counts = sum_counts(codes, count_segment_values, len(segments) * 2**_SEGMENT_BITS)
    histograms = iter(counts.reshape(len(segments), -1) / max(1, num_codes))
    partitions = [
        BitPartition(
            group,
            [
                _compute_distance_histogram(next(histograms), max_distance)
                for _ in group
            ],
        )
        for group in groups
    ]
    return SearchPlan(partitions, num_codes, max_distance)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split the bits into ``num_groups`` balanced groups, greedily adding the most correlated bit.

    ``cooccurrence[i, j]`` is the fraction of codes with both bit i and bit j set.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(means * (1 - means))
    scale = np.outer(stddevs, stddevs)
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.where(
        scale > 0, scale, 1
    )
    # Treat constant bits as perfectly correlated: they are no more selective than copies of a bit.
    correlation[np.outer(stddevs == 0, stddevs == 0)] = 1
    np.fill_diagonal(correlation, 0)

    unassigned, groups = list(range(CODE_BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        group = []
        size = len(unassigned) // remaining_groups
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find minimum-cost thresholds that satisfy the pigeonhole principle by dynamic programming.

    ``costs[p][c, t]`` is the cost of threshold t (0 to d) for code c in partition p; threshold -1
    has zero cost. Threshold t uses t + 1 budget units, and each code must use d + 1 units in total.
    """
    num_codes, budget = costs[0].shape
    min_cost = np.full((num_codes, budget + 1), np.inf)
    min_cost[:, 0] = 0
    backpointers = []
    for cost in costs:
        cost_by_units = np.column_stack([np.zeros(num_codes), cost])
        options = [
            min_cost[:, spent::-1] + cost_by_units[:, : spent + 1]
            for spent in range(budget + 1)
        ]
        backpointers.append(
            np.column_stack([option.argmin(axis=1) for option in options])
        )
        min_cost = np.column_stack([option.min(axis=1) for option in options])

    units = np.empty((len(costs), num_codes), np.int64)
    remaining_budget = np.full(num_codes, budget)
    for partition in reversed(range(len(costs))):
        units[partition] = backpointers[partition][
            np.arange(num_codes), remaining_budget
        ]
        remaining_budget -= units[partition]
    return units - 1


def _get_unsigned_codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _extract_bits(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Extract the bits at ``positions`` from each code and pack them into an integer."""
    bits = (
        ((codes >> position) & 1) << i for i, position in enumerate(positions.tolist())
    )
    return sum(bits).astype(np.int64)


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = (
        (_get_unsigned_codes(batch)[:, None] >> np.arange(CODE_BITS, dtype=np.uint64))
        & 1
    ).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_distance_histogram(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the ``histogram`` mass at each Hamming distance from each value, bit by bit."""
    values = np.arange(len(histogram))
    mass_by_distance = np.outer(histogram, np.eye(1, max_distance + 1))
    for bit in range(_SEGMENT_BITS):
        mass_by_distance[:, 1:] += mass_by_distance[values ^ (1 << bit), :-1]
    return mass_by_distance


def _enumerate_cells(
    codes: np.ndarray, partition: BitPartition, threshold: int, probe: bool
) -> Iterator[pa.RecordBatch]:
    """Pair each code with every cell of ``partition`` within Hamming distance ``threshold``."""
    flip_masks = partition.flips(threshold)
    partition_mask = np.uint64(sum(partition.bits))
    for chunk in slice_by_budget(
        np.full(len(codes), len(flip_masks)), _PAIRS_PER_BATCH
    ):
        cells = (
            ((codes[chunk] & partition_mask)[:, None] ^ flip_masks)
            .ravel()
            .view(np.int64)
        )
        nodes = codes[chunk].repeat(len(flip_masks)).view(np.int64)
        yield pa.record_batch(
            {"cell": cells, "node": nodes, "probe": np.full(len(cells), probe)}
        )


def _group_into_tiles(entries_df: DataFrame, tile_codes: int) -> DataFrame:
    """Group codes into ``probes`` and ``stored`` lists so each pair in a cell shares one row."""
    split_counts_df = entries_df.groupBy("cell").agg(
        *measures(
            probe_cuts=f"ceil(count_if(probe) / {tile_codes})",
            stored_cuts=f"ceil(count_if(NOT probe) / {tile_codes})",
        )
    )
    skewed_cells_df = materialize(
        split_counts_df.filter("probe_cuts > 1 OR stored_cuts > 1")
    )
    return (
        skew_aware_lookup_join(entries_df, skewed_cells_df, "cell", "left")
        .selectExpr(
            "*",
            *fields(
                own="pmod(xxhash64(node), coalesce(if(probe, probe_cuts, stored_cuts), 1))",
                others="coalesce(if(probe, stored_cuts, probe_cuts), 1)",
            ),
        )
        .filter("others > 0")
        .selectExpr("*", "explode(sequence(0, others - 1)) AS other")
        .selectExpr(
            "*", *fields(down="if(probe, own, other)", across="if(probe, other, own)")
        )
        .repartition("cell", "down", "across")
        .groupBy("cell", "down", "across")
        .agg(
            *measures(
                probes="collect_list(if(probe, node, NULL))",
                stored="collect_list(if(probe, NULL, node))",
            )
        )
        .filter("array_min(probes) < array_max(stored)")
        .select("probes", "stored")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by exact Hamming distance and yield their spanning edges.

    Every code finds all its neighbours, so a pair is kept only when the probe is the smaller code.
    """
    for batch in filter(len, batches):
        pair_counts = (
            flatten_lists(batch["probes"])[1] * flatten_lists(batch["stored"])[1]
        )
        for chunk in slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
            probes, probe_counts = flatten_lists(batch["probes"][chunk])
            stored, stored_counts = flatten_lists(batch["stored"][chunk])
            candidate_counts = stored_counts.repeat(probe_counts)
            start_offsets = lengths_to_offsets(stored_counts)[:-1].repeat(probe_counts)
            left = probes.repeat(candidate_counts)
            right = stored[ragged_range(start_offsets, candidate_counts)]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (left < right) & (distances <= max_distance)
            yield build_spanning_edges(left[is_match], right[is_match])
