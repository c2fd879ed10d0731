"""Global percentile ranks without a single-partition sort.

A pool is a group of rows that are ranked against each other. A quantile sketch picks boundaries
that split each pool into range buckets (``_slice``) of similar size, and one counting pass gives
the number of rows before each bucket. A row's rank is that offset plus its rank within the bucket,
so the sketch affects load balancing but never the result.

Rows equal to a boundary get their own bucket. Any value frequent enough to cause skew becomes a
boundary, and its rank follows from the counts alone, so its rows can be salted across all tasks.

Tied rows get their average rank. It is represented as the integer ``rank_sum``, the first plus the
last rank of the tie. Scores and score differences then take one division each, and compare exactly
with each other and with thresholds.

These operators scan their input three times, so it must be a materialized table or a simple
projection of one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from stallwatch.cluster.sizing import estimate_size_bytes
from stallwatch.functions import fields, measures, number_array, over, tie_key

_MIN_SORT_KEY = -(2**63)
_ROWS_PER_SLICE = 1_000_000
_MIN_BUCKETS = 16
# A boundary's rank error is at most the bucket size divided by this value.
_BOUNDARY_PRECISION = 16
# Each task sends a sketch whose size grows with the boundary count. Above this many boundaries per
# pool, exact ranking estimates them from a fixed-size sample instead.
_MAX_SKETCHED_BOUNDARIES = 256
_SAMPLES_PER_BOUNDARY = 64


def percentile_score_sql(rank_sum: str, pool_size: str) -> str:
    """Return SQL that scales a ``rank_sum``, or a difference of two, to the 0-100 score range."""
    return f"(50 * ({rank_sum}) / {pool_size})"


def with_rank_sums(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Mapping[str, str],
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Rank several columns globally at once.

    Args:
        id_cols: Columns that uniquely identify a row.
        value_cols: Maps each output ``rank_sum`` column to the non-null column to rank.
        gather_by: Subset of ``id_cols`` to repartition by when merging the ranks back into the
            rows, if the next step needs that partitioning.

    Returns:
        ``df`` with the rank sum columns and ``pool_size``, the total row count.
    """
    if len(value_cols) == 1:
        [(name, value)] = value_cols.items()
        return with_pooled_rank_sum(df, id_cols, value).withColumnRenamed(
            "rank_sum", name
        )

    ranked_df = with_pooled_rank_sum(
        _unpivot(df, id_cols, value_cols), id_cols, "_value", "_pool", len(value_cols)
    )
    pivot_aggs = {
        name: f"max(if(_pool = {pool}, rank_sum, NULL))"
        for pool, name in enumerate(value_cols)
    }
    payload = struct(*(df[name] for name in df.columns if name not in id_cols))
    # A join would require partitioning by all ID columns; an aggregation accepts a subset.
    return (
        ranked_df.select(*id_cols, "_pool", "rank_sum", "pool_size")
        .unionByName(
            df.select(*id_cols, payload.alias("_rest")), allowMissingColumns=True
        )
        .repartition(*(gather_by or id_cols))
        .groupBy(*id_cols)
        .agg(
            *measures(
                _rest="any_value(_rest, true)", **pivot_aggs, pool_size="max(pool_size)"
            )
        )
        .select(*id_cols, "_rest.*", *value_cols, "pool_size")
    )


def with_pooled_rank_sum(
    df: DataFrame,
    id_cols: Sequence[str],
    value: str,
    pool: str = "0",
    pool_count: int = 1,
) -> DataFrame:
    """Add ``rank_sum`` and ``pool_size`` for ``value`` within each of a few large pools.

    ``pool`` is a SQL expression for the pool index, from 0 to ``pool_count - 1``. If all rows in a
    pool are tied, they all score 50.
    """
    buckets = _bucketize_pools(df, value, pool, pool_count)
    salt_count = buckets.cuts.per_pool
    window = over(["_slice", "_salt"], ["_key"])
    return (
        df.selectExpr(
            "*",
            *fields(
                _key=tie_key(value),
                _slice=buckets.cuts.slice_of("_key", pool),
                _on_cut="getbit(_slice, 0) = 0",
                _salt=f"if(_on_cut, pmod(xxhash64({', '.join(id_cols)}), {salt_count}), 0)",
            ),
        )
        .selectExpr(
            "*",
            *fields(
                rank_sum=(
                    f"if(_on_cut, {buckets.middle('_slice')},"
                    f" 2 * {buckets.before('_slice')} + rank() {window} + count(*) {window})"
                ),
                pool_size=buckets.pool_size(pool),
            ),
        )
        .drop("_key", "_slice", "_on_cut", "_salt")
    )


def rank_against_population(
    df: DataFrame, population_df: DataFrame, value: str, pool: str, pool_count: int
) -> DataFrame:
    """Like ``with_pooled_rank_sum``, but rank only ``df``, a small subset of ``population_df``.

    The population is counted but never ranked. Each bucket's task receives the population's keys
    as one unsorted array and counts how many fall between the keys of its own subset rows.
    """
    buckets = _bucketize_pools(population_df, value, pool, pool_count)
    bucket_exprs = fields(
        _key=tie_key(value), _slice=buckets.cuts.slice_of("_key", pool)
    )
    on_boundary = "getbit(_slice, 0) = 0"
    bucketed_df = df.selectExpr("*", *bucket_exprs, *fields(_within="0L"))
    keys_df = population_df.selectExpr(*bucket_exprs).filter(f"NOT {on_boundary}")
    key_arrays_df = keys_df.groupBy("_slice").agg(*measures(_keys="collect_list(_key)"))

    def rank_within_bucket(subset: pa.Table, population: pa.Table) -> pa.Table:
        unique_keys, inverse = np.unique(subset["_key"].to_numpy(), return_inverse=True)
        population_keys = pc.list_flatten(population["_keys"]).to_numpy()
        insertion_points = np.concatenate(
            [
                np.searchsorted(unique_keys, population_keys, side)
                for side in ("left", "right")
            ]
        )
        local_rank_sums = (
            np.bincount(insertion_points, minlength=len(unique_keys)).cumsum() + 1
        )
        return subset.drop_columns("_within").append_column(
            "_within", [local_rank_sums[inverse]]
        )

    cogrouped = (
        bucketed_df.filter(f"NOT {on_boundary}")
        .groupBy("_slice")
        .cogroup(key_arrays_df.groupBy("_slice"))
    )
    rank_sum = f"if({on_boundary}, {buckets.middle('_slice')}, 2 * {buckets.before('_slice')} + _within)"
    return (
        cogrouped.applyInArrow(rank_within_bucket, bucketed_df.schema.toNullable())
        .unionByName(bucketed_df.filter(on_boundary))
        .selectExpr(
            *df.columns, *fields(rank_sum=rank_sum, pool_size=buckets.pool_size(pool))
        )
    )


def with_approximate_percentiles(
    df: DataFrame, value_cols: Mapping[str, str], max_error: float
) -> DataFrame:
    """Add percentile scores within ``max_error`` points of the exact ones, without shuffling rows.

    Each row gets the midrank of its bucket. This preserves row order, is exact for very frequent
    values, and is otherwise off by at most half a bucket.
    """
    safety_factor = 1 + 4 / _BOUNDARY_PRECISION
    keys_df = _keys(_unpivot(df, [], value_cols), "_value", "_pool")
    buckets = _RangeBuckets.measure(
        keys_df,
        _BucketBoundaries.place(
            keys_df, len(value_cols), per_pool=50 * safety_factor / max_error
        ),
    )
    scores = {
        name: percentile_score_sql(
            buckets.middle(buckets.cuts.slice_of(tie_key(value), str(pool))),
            buckets.pool_size(str(pool)),
        )
        for pool, (name, value) in enumerate(value_cols.items())
    }
    return df.selectExpr("*", *fields(**scores))


def _unpivot(
    df: DataFrame, id_cols: Sequence[str], value_cols: Mapping[str, str]
) -> DataFrame:
    values_sql = ", ".join(value_cols.values())
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (_pool, _value)"
    )


def _keys(df: DataFrame, value: str, pool: str) -> DataFrame:
    return df.selectExpr(*fields(_number=pool, _key=tie_key(value)))


def _bucketize_pools(
    df: DataFrame, value: str, pool: str, pool_count: int
) -> _RangeBuckets:
    """Split every pool into range buckets, with the bucket count set by the largest pool."""
    keys_df = _keys(df, value, pool)
    per_pool = _MIN_BUCKETS
    sketch_input_df = keys_df
    # A row takes at least one byte, so the count can be skipped for small tables.
    if estimate_size_bytes(df) > _MIN_BUCKETS * _ROWS_PER_SLICE:
        pool_sizes = dict(keys_df.groupBy("_number").count().collect())
        per_pool = max(
            [per_pool, *(size / _ROWS_PER_SLICE for size in pool_sizes.values())]
        )
        if per_pool > _MAX_SKETCHED_BOUNDARIES:
            sample_size = _SAMPLES_PER_BOUNDARY * per_pool
            fractions = {
                pool_id: min(1.0, sample_size / size)
                for pool_id, size in pool_sizes.items()
            }
            sketch_input_df = keys_df.sampleBy("_number", fractions, 0)
    return _RangeBuckets.measure(
        keys_df, _BucketBoundaries.place(sketch_input_df, pool_count, per_pool)
    )


@dataclass(frozen=True)
class _BucketBoundaries:
    """A flat list of ``per_pool`` ascending boundary keys for each pool.

    Each pool's first boundary is a sentinel below any real key.
    """

    keys: list[int]
    per_pool: int

    @classmethod
    def place(
        cls, keys_df: DataFrame, pool_count: int, per_pool: float
    ) -> _BucketBoundaries:
        """Estimate at least ``per_pool`` boundaries for each pool at evenly spaced quantiles."""
        boundary_count = 2 ** max(1, math.ceil(math.log2(per_pool)))
        probabilities = number_array(
            (i / boundary_count for i in range(1, boundary_count)), "double"
        )
        sketch = f"percentile_approx(_key, {probabilities}, {_BOUNDARY_PRECISION * boundary_count})"
        keys_by_pool = dict(
            keys_df.groupBy("_number").agg(*measures(cuts=sketch)).collect()
        )
        padding = [_MIN_SORT_KEY] * (boundary_count - 1)
        return cls(
            [
                key
                for p in range(pool_count)
                for key in (_MIN_SORT_KEY, *keys_by_pool.get(p, padding))
            ],
            boundary_count,
        )

    def slice_of(self, key: str, pool: str) -> str:
        """Return SQL that finds the bucket of ``key`` by binary search.

        Bucket 2i holds keys equal to boundary i, and bucket 2i + 1 those between it and the next.
        """
        boundaries = number_array(self.keys, "bigint")
        steps = [
            self.per_pool >> shift for shift in range(1, self.per_pool.bit_length())
        ]
        return (
            f"aggregate({number_array(steps, 'int')}, int({pool} * {self.per_pool}),"
            f" (cut, step) -> if({boundaries}[cut + step] <= {key}, cut + step, cut),"
            f" cut -> 2 * cut + int({boundaries}[cut] < {key}))"
        )


@dataclass(frozen=True)
class _RangeBuckets:
    """Bucket boundaries and the exact row count of every bucket in every pool."""

    cuts: _BucketBoundaries
    sizes: list[list[int]]

    @classmethod
    def measure(
        cls, keys_df: DataFrame, boundaries: _BucketBoundaries
    ) -> _RangeBuckets:
        """Count the rows in each bucket."""
        bucketed_df = keys_df.selectExpr(
            *fields(_slice=boundaries.slice_of("_key", "_number"))
        )
        counts = dict(bucketed_df.groupBy("_slice").count().collect())
        sizes = [
            counts.get(bucket_id, 0) for bucket_id in range(2 * len(boundaries.keys))
        ]
        stride = 2 * boundaries.per_pool
        return cls(
            boundaries,
            [sizes[start : start + stride] for start in range(0, len(sizes), stride)],
        )

    def before(self, bucket_id: str) -> str:
        """Return SQL for the number of rows in the preceding buckets of the same pool."""
        offsets = [
            offset
            for sizes in self.sizes
            for offset in accumulate(sizes[:-1], initial=0)
        ]
        return f"{number_array(offsets, 'bigint')}[{bucket_id}]"

    def middle(self, bucket_id: str) -> str:
        """Return SQL for the ``rank_sum`` of the bucket's rows, treating them all as tied."""
        rank_sums = []
        for sizes in self.sizes:
            total = sum(sizes)
            for size, last_rank in zip(sizes, accumulate(sizes), strict=True):
                rank_sums.append(total if size == total else 2 * last_rank - size + 1)
        return f"{number_array(rank_sums, 'bigint')}[{bucket_id}]"

    def pool_size(self, pool: str) -> str:
        """Return SQL for the number of rows in the pool."""
        return f"{number_array(map(sum, self.sizes), 'bigint')}[{pool}]"
