"""Near-duplicate detection for embeddings using multi-pass sorted random-projection LSH.

Each pass sorts the vectors of a label lexicographically by the signs of random projections
(Charikar, 2002; Ravichandran, Pantel and Hovy, 2005) and compares each vector with a bounded window
of neighbours. Vectors that share a signature prefix form a run (an LSH bucket). Runs longer than
the window are compared exhaustively, in tiles, so dense buckets do not lose matches. A pair is
counted only in the first pass where it is a candidate, so passes are combined without ever
materializing a list of pairs.

Candidates are prefiltered with a 128-bit sketch, and only vectors with a likely match are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, measures
from stallwatch.llm.batches import lists_to_matrix
from stallwatch.llm.components import find_local_roots, with_component_id, with_root
from stallwatch.llm.tables import named, with_running_total
from stallwatch.operators.joins import skew_aware_lookup_join

_SIGNATURE_BITS = 63
_SKETCH_WORDS = 2
_TILE_KEY = ("pass", "down", "across")


@dataclass(frozen=True)
class ProjectionSettings:
    """Similarity threshold and recall settings for the near-duplicate search.

    Attributes:
        window: Number of neighbours on each side that a vector is compared with in each pass.
        miss_rate: Maximum false-negative rate for a pair at ``min_cosine``; it is lower for more
            similar pairs. Together with the table size, it determines the number of passes.
        block_rows: Maximum number of vectors on each side of a tile that a task compares at once.
    """

    min_cosine: float = 0.98
    window: int = 32
    miss_rate: float = 1e-6
    block_rows: int = 512
    seed: int = 42

    @property
    def flip_rate(self) -> float:
        """The probability that a sign bit differs between two vectors at ``min_cosine``."""
        return max(1e-6, math.acos(self.min_cosine) / math.pi)

    @property
    def sketch_distance(self) -> int:
        """The sketch Hamming distance that a match exceeds with probability <= miss_rate / 2."""
        bits, rate = 64 * _SKETCH_WORDS, self.flip_rate
        probabilities = (
            math.comb(bits, k) * rate**k * (1 - rate) ** (bits - k)
            for k in range(bits, 0, -1)
        )
        return sum(tail > self.miss_rate / 2 for tail in accumulate(probabilities))

    def passes(self, prefix_bits: int) -> int:
        """Return the passes needed so a match never shares a run with probability <= miss_rate / 2."""
        collision_prob = (1 - self.flip_rate) ** prefix_bits
        return math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob))


def group_similar_vectors(
    df: DataFrame,
    settings: ProjectionSettings = ProjectionSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their labels are equal and their cosine similarity, in double precision, is at
    least ``min_cosine``. ``n_links`` is the number of other rows that a row matches.
    ``component_id`` is the smallest id in its connected component, and the row with that id is kept.

    A row matches nothing if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Vectors of different lengths never match. Duplicate rows match like any
    identical vectors and each produce an output row; all rows that share the smallest id are kept.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and an empty input returns no rows.
    """
    if not 0 < settings.min_cosine <= 1:
        raise ValueError("The minimum cosine must be above 0 and at most 1.")
    label = named(label_column) if label_column else lit(0)
    vector = named(vector_column)
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    digest_parts = (F.hex(xxhash64(lit(salt), label, vector)) for salt in (0, 1))
    hashed_df = materialize(
        df.select(
            monotonically_increasing_id().alias("row"),
            named(id_column).alias("vec_id"),
            when(is_valid, concat_ws(" ", *digest_parts)).alias("digest"),
            xxhash64(label, size(vector)).alias("group"),
            vector.alias("vector"),
        )
    )
    distinct_df = materialize(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "group")
        .agg(*measures(node="min(row)", copies="count(*)", vector="first(vector)"))
    )
    edges = _find_edges(distinct_df, settings)
    match_counts = edges.groupBy("node").agg(*measures(links="sum(links)"))
    digest_lookup = distinct_df.join(match_counts, "node", "left").select(
        "digest", "node", "copies", "links"
    )
    row_nodes = skew_aware_lookup_join(
        hashed_df.select("row", "vec_id", "digest"), digest_lookup, "digest", "left"
    ).selectExpr(
        "vec_id",
        *fields(
            node="coalesce(node, row)",
            n_links="coalesce(links, 0) + coalesce(copies - 1, 0)",
        ),
    )
    return with_component_id(
        with_root(materialize(row_nodes), edges), "vec_id"
    ).selectExpr(
        "vec_id", "n_links", "component_id", *fields(kept="vec_id <=> component_id")
    )


def _find_edges(distinct_df: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return a match count (``links``) and local ``root`` per tile and ``node`` with new matches."""
    [[max_group_size]] = (
        distinct_df.groupBy("group").count().agg(F.max("count")).collect()
    )
    # Choose the prefix length so that each run holds about one window of unrelated vectors.
    prefix_bits = max(4, math.ceil(math.log2((max_group_size or 1) / settings.window)))
    ranked_df = _rank_by_signature(distinct_df, prefix_bits, settings)
    candidates_df = (
        _assign_to_tiles(ranked_df, settings)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _filter_by_sketch(tile, settings),
            "pass int, down bigint, across bigint, node bigint",
        )
    )
    # Ranks keep increasing across passes, so sorting by rank also sorts by pass.
    ranks_by_node = (
        ranked_df.groupBy("node")
        .agg(*measures(trail="sort_array(collect_list(struct(rank, run)))"))
        .selectExpr("node", *fields(ranks="trail.rank", runs="trail.run"))
    )
    return materialize(
        materialize(candidates_df)
        .join(ranks_by_node, "node")
        .join(distinct_df.select("node", "group", "copies", "vector"), "node")
        .groupBy(*_TILE_KEY, "group")
        .applyInArrow(
            lambda tile: _verify_candidates(tile, settings),
            "node bigint, root bigint, links bigint",
        )
    )


def _rank_by_signature(
    distinct_df: DataFrame, prefix_bits: int, settings: ProjectionSettings
) -> DataFrame:
    """Return each node's ``rank`` and ``run`` (signature-prefix bucket) in each ``pass``."""
    num_passes = settings.passes(prefix_bits)

    @arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signs = _compute_sign_bits(vectors, _SKETCH_WORDS + num_passes, settings.seed)
        return pa.ListArray.from_arrays(
            np.arange(len(signs) + 1) * signs.shape[1], signs.ravel()
        )

    signatures_df = materialize(
        distinct_df.select("node", "group", compute_signatures("vector").alias("signs"))
    )
    exploded_df = signatures_df.selectExpr(
        "node",
        "group",
        f"slice(signs, 1, {_SKETCH_WORDS}) AS sketch",
        f"posexplode(slice(signs, {_SKETCH_WORDS + 1}, {num_passes})) AS (pass, signature)",
    ).withColumn("signature", shiftrightunsigned("signature", 64 - _SIGNATURE_BITS))
    ranked_df = with_running_total(
        exploded_df, "rank", lit(1), ["pass", "group", "signature", "node"]
    )
    run = xxhash64(
        "pass", "group", shiftright("signature", _SIGNATURE_BITS - prefix_bits)
    )
    return ranked_df.select("node", "sketch", "pass", "rank", run.alias("run"))


def _assign_to_tiles(ranked_df: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Replicate each row to every tile pairing its block with one its window or run overlaps."""
    block_size = settings.block_rows
    window = settings.window
    blocked_df = ranked_df.selectExpr("*", *fields(block=f"rank DIV {block_size}"))
    long_runs = (
        blocked_df.groupBy("run")
        .agg(*measures(first="min(block)", last="max(block)", members="count(*)"))
        .filter(f"members > {window} AND first < last")
        # Explode to one row per block so that a long run cannot skew the join below.
        .selectExpr("run", "first", "last", "explode(sequence(first, last)) AS block")
    )
    min_block = f"least(first, greatest(0, rank - {window}) DIV {block_size})"
    max_block = f"greatest(last, (rank + {window}) DIV {block_size})"
    return (
        blocked_df.join(materialize(long_runs), ["run", "block"], "left")
        .selectExpr("*", f"explode(sequence({min_block}, {max_block})) AS other")
        .selectExpr(
            *ranked_df.columns,
            *fields(down="least(block, other)", across="greatest(block, other)"),
        )
    )


def _compute_sign_bits(vectors: pa.Array, num_words: int, seed: int) -> np.ndarray:
    """Pack the signs of ``64 * num_words`` random projections of each vector into 64-bit words."""
    lengths = vectors.value_lengths().to_numpy()
    signs = np.empty((len(vectors), num_words), np.int64)
    for length in np.unique(lengths).tolist():
        mask = lengths == length
        matrix = _to_scaled_matrix(vectors.filter(mask))
        rng = np.random.default_rng([seed, length])
        for word in range(num_words):
            is_positive = matrix @ rng.standard_normal((length, 64)) > 0
            signs[mask, word] = np.packbits(is_positive, axis=1).view("<i8").ravel()
    return signs


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_candidate_pairs(
    tile: pa.Table, ranks: np.ndarray, runs: np.ndarray, settings: ProjectionSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask of their unique candidate pairs."""
    blocks = ranks // settings.block_rows
    left_block, right_block = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("down", "across")
    )
    rank_diff = ranks[right_block] - ranks[left_block, None]
    is_candidate = (rank_diff > 0) & (
        (rank_diff <= settings.window) | (runs[right_block] == runs[left_block, None])
    )
    return left_block, right_block, is_candidate


def _filter_by_sketch(tile: pa.Table, settings: ProjectionSettings) -> pa.Table:
    """Keep the rows of a tile that have a candidate within the sketch Hamming distance threshold."""
    left_block, right_block, is_candidate = _find_candidate_pairs(
        tile, tile["rank"].to_numpy(), tile["run"].to_numpy(), settings
    )
    rows, columns = np.nonzero(is_candidate)
    left = left_block[rows]
    right = right_block[columns]
    sketches = lists_to_matrix(tile["sketch"].combine_chunks()).view(np.uint64)
    distances = sum(np.bitwise_count(word[left] ^ word[right]) for word in sketches.T)
    is_similar = distances <= settings.sketch_distance
    return tile.select([*_TILE_KEY, "node"]).take(
        np.union1d(left[is_similar], right[is_similar])
    )


def _verify_candidates(tile: pa.Table, settings: ProjectionSettings) -> pa.Table:
    """Verify candidates by cosine similarity and return each node's match count and local root.

    Pairs that were already candidates in an earlier pass are skipped to avoid double counting.
    """
    current_pass = tile["pass"][0].as_py()
    ranks, runs = (
        lists_to_matrix(tile[name].combine_chunks()).T for name in ("ranks", "runs")
    )
    left_block, right_block, is_candidate = _find_candidate_pairs(
        tile, ranks[current_pass], runs[current_pass], settings
    )
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    cosines = (
        matrix[left_block]
        @ matrix[right_block].T
        / np.outer(norms[left_block], norms[right_block])
    )
    rows, columns = np.nonzero(is_candidate & (cosines >= settings.min_cosine))
    left = left_block[rows]
    right = right_block[columns]
    for rank, run in zip(ranks[:current_pass], runs[:current_pass], strict=True):
        is_new_pair = (np.abs(rank[left] - rank[right]) > settings.window) & (
            run[left] != run[right]
        )
        left = left[is_new_pair]
        right = right[is_new_pair]

    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(
        np.concatenate([left, right]), np.concatenate([copies[right], copies[left]])
    )
    matched_rows, roots = find_local_roots(left, right)
    nodes = tile["node"].to_numpy()
    return pa.table(
        {
            "node": nodes[matched_rows],
            "root": nodes[roots],
            "links": match_counts[matched_rows].astype("i8"),
        }
    )
