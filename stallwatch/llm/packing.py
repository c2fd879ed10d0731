"""Pack document pieces into as few fixed-length training sequences as possible.

The search uses only piece lengths. Pieces are hash-partitioned into pools of bounded size, so each
pool has a representative mix of long and short pieces regardless of input order. Each task packs
its pool with best-fit decreasing and a swap-based local search. Underfull sequences are then
repartitioned into new pools, so the search can combine sequences from different pools.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from stallwatch.cluster.workspace import materialize_with_metrics
from stallwatch.functions import measures
from stallwatch.llm.batches import lengths_to_offsets
from stallwatch.llm.bin_search import best_fit_decreasing, improve_by_local_search

_PLAN_SCHEMA = "row bigint, lot bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and search limits for packing.

    Attributes:
        pool_pieces: Approximate number of pieces per pool.
        max_deals: Maximum number of partition-and-pack rounds. Packing stops early if the sequence
            count cannot be reduced or a round makes no progress.
    """

    capacity: int = 4096
    pool_pieces: int = 4096
    max_deals: int = 6


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize_pieces``.
    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Every row is placed exactly once, including duplicates, and empty input gives an empty result.
    Sequence ids are arbitrary. Raises ``ValueError`` if a length is null, below 1 or above the
    capacity.
    """
    capacity = settings.capacity
    indexed_df, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"),
            xxhash64("doc_id", "piece", "length").alias("lot"),
            col("length").cast("long").alias("length"),
            struct("*").alias("carried"),
        ),
        misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
        pieces=f"count_if(length < {capacity})",
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces are not 1 to {capacity} tokens long."
        )
    short_df = indexed_df.filter(f"length < {capacity}")
    plan_df = _plan_packing(
        short_df.select("row", "lot", "length"), metrics["pieces"], settings
    )
    packed_df = short_df.join(plan_df, "row").select(
        "carried.*", "sequence_id", "offset"
    )
    full_length_df = indexed_df.filter(f"length = {capacity}")
    return packed_df.union(full_length_df.selectExpr("carried.*", "row", "0L"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated ``ids`` and ``pieces``."""
    parts_sql = "sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *measures(length="sum(length)", parts=parts_sql)
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _plan_packing(
    pieces: DataFrame, num_pieces: int, settings: PackingSettings
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` for each ``row``."""
    capacity = settings.capacity
    is_underfull = f"fill < {capacity}"
    pending_df = pieces
    partition_key = "row"
    num_sequences = num_pieces + 1
    completed_dfs = []
    for round_index in range(max(1, settings.max_deals)):
        num_pools = max(1, math.ceil(num_pieces / settings.pool_pieces))
        plan_df, metrics = materialize_with_metrics(
            _pack_pools(
                pending_df,
                pmod(xxhash64(partition_key, lit(round_index)), lit(num_pools)),
                capacity,
            ),
            pieces=f"count_if({is_underfull})",
            sequences=f"count_if({is_underfull} AND offset = 0)",
            slack=f"coalesce(sum(if(offset = 0, {capacity} - fill, 0)), 0)",
        )
        completed_dfs.append(plan_df.filter(f"NOT {is_underfull}"))
        pending_df = plan_df.filter(is_underfull)
        partition_key = "sequence_id"
        if (
            num_pools == 1
            or metrics["slack"] < capacity
            or metrics["sequences"] == num_sequences
        ):
            break
        num_pieces = metrics["pieces"]
        num_sequences = metrics["sequences"]
    for completed_df in completed_dfs:
        pending_df = pending_df.union(completed_df)
    return pending_df.select("row", "sequence_id", "offset")


def _pack_pools(pieces: DataFrame, pool_id: Column, capacity: int) -> DataFrame:
    grouped = pieces.withColumn("pool", pool_id).groupBy("pool")
    return grouped.applyInArrow(lambda pool: _pack_pool(pool, capacity), _PLAN_SCHEMA)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, starting from its existing sequence assignments if present.

    Each sequence uses the row id of its first piece as its id, so ids are unique across pools.
    """
    pool = pool.sort_by([("lot", "ascending"), ("row", "ascending")])
    lengths = pool["length"].to_numpy()
    if "sequence_id" in pool.column_names:
        bins = np.unique(pool["sequence_id"].to_numpy(), return_inverse=True)[1]
    else:
        bins = best_fit_decreasing(lengths, capacity)
    bins = improve_by_local_search(lengths, bins, capacity)

    order = np.argsort(bins, kind="stable")
    pool, bins, offsets = (
        pool.take(order),
        bins[order],
        lengths_to_offsets(lengths[order]),
    )
    bin_starts = np.searchsorted(bins, bins)
    bin_ends = np.searchsorted(bins, bins, "right")
    return pa.table(
        {name: pool[name] for name in ("row", "lot", "length")}
        | {
            "sequence_id": pool["row"].take(bin_starts),
            "offset": offsets[:-1] - offsets[bin_starts],
            "fill": offsets[bin_ends] - offsets[bin_starts],
        }
    )
