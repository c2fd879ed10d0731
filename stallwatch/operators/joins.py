"""Skew-aware joins for tables in which a few keys hold a large share of the rows.

Adaptive query execution (AQE) can split a skewed join, but only if both sides come directly from a
shuffle. It also measures compressed bytes, so a key that repeats a million times looks small. Hot
keys are therefore detected up front and salted: their rows are spread over a number of tasks
proportional to their weight, and the matching rows on the other side are replicated for each salt.
The choice of salted keys affects only load balance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from stallwatch.cluster.sizing import (
    broadcast_limit,
    estimate_size_bytes,
    get_shuffle_partitions,
)

# Maps each hot key value to its share of the join's workload.
KeyShares = Mapping[object, float]

# Any skew beyond the most frequent keys is left to AQE.
_MAX_HOT_KEYS = 100
# Approximate size of the sample used to estimate key frequencies.
_PROBE_BYTES = 8 * 2**20
_SALTS_PER_TASK = 8
_NO_HOT_KEYS: KeyShares = MappingProxyType({})


class KeySkewProbe:
    """Estimates the value frequencies of a table's key columns.

    All keys are profiled lazily in a single pass. Broadcastable tables are skipped, as are
    streaming DataFrames, whose micro-batches are probed individually.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows = rows
        self._keys = keys

    @property
    def total(self) -> float:
        """The estimated row count."""
        return self._measured[0]

    def heaviest(self, key: str) -> dict[object, float]:
        """Return estimated row counts for the most frequent values of ``key``, including null."""
        return self._measured[1][key]

    def hot(self, key: str) -> KeyShares:
        """Return the values of ``key`` that each exceed half the average rows per task."""
        return _compute_hot_key_shares(self.heaviest(key), self.total, self._rows)

    def is_even(self, key: str) -> bool:
        """Return whether the table was profiled and ``key`` has no non-null hot values."""
        return self.total > 0 and not self.hot(key).keys() - {None}

    @cached_property
    def _measured(self) -> tuple[float, dict[str, dict[object, float]]]:
        if self._rows.isStreaming or _is_broadcastable(self._rows):
            return 0, {key: {} for key in self._keys}
        fraction = min(1.0, _PROBE_BYTES / max(1, estimate_size_bytes(self._rows)))
        sample_df = self._rows.select(*self._keys).sample(fraction, seed=0)
        top_k_exprs = (f"approx_top_k({key}, {_MAX_HOT_KEYS})" for key in self._keys)
        [(sample_count, *top_values)] = sample_df.selectExpr(
            "count(*)", *top_k_exprs
        ).collect()
        counts = (
            {value: n / fraction for value, n in top if n > 1} for top in top_values
        )
        return sample_count / fraction, dict(zip(self._keys, counts, strict=True))


def find_hot_keys(rows: DataFrame, key: str) -> KeyShares:
    """Return the values of ``key``, including null, that exceed half the average rows per task."""
    return KeySkewProbe(rows, key).hot(key)


def skew_aware_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: KeySkewProbe | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup_df`` with few rows per key.

    Args:
        on: The join keys. Only the first is checked for skew.
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        keys_like: A probe of a materialised table with the same hot keys as ``rows``. Passing one
            avoids computing ``rows`` twice.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    probe = keys_like or KeySkewProbe(rows, join_keys[0])
    hot_keys = _NO_HOT_KEYS if _is_broadcastable(lookup_df) else probe.hot(join_keys[0])
    return salted_join(rows, lookup_df, join_keys, how, hot_left=hot_keys)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_probe: KeySkewProbe,
    right_probe: KeySkewProbe,
) -> DataFrame:
    """Inner-join two tables, weighting each key by the product of its row counts on both sides.

    For each hot key, the larger side is salted and the smaller side is replicated. Both inputs
    must come from ``with_salt_seed``.
    """
    left_counts = left_probe.heaviest(key)
    right_counts = right_probe.heaviest(key)
    pair_counts = {
        value: left_counts.get(value, 1) * right_counts.get(value, 1)
        for value in left_counts | right_counts
    }
    pair_counts.pop(None, None)
    hot_keys = _compute_hot_key_shares(
        pair_counts,
        max(left_probe.total, right_probe.total, sum(pair_counts.values())),
        left,
    )
    hot_left = {
        value: hot_keys[value]
        for value in hot_keys
        if left_counts.get(value, 1) >= right_counts.get(value, 1)
    }
    return salted_join(left, right, [key], hot_left=hot_left, hot_right=hot_keys).drop(
        "_lot"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_left: KeyShares = _NO_HOT_KEYS,
    hot_right: KeyShares = _NO_HOT_KEYS,
) -> DataFrame:
    """Equi-join two tables, salting the given hot values of the first join key in ``on``."""
    if hot_right and how != "inner":
        raise ValueError("Only an inner join can copy its left side.")
    if not hot_left and not hot_right:
        return left.join(right, list(on), how)

    hot_right_only = {
        value: share for value, share in hot_right.items() if value not in hot_left
    }
    left = _with_salt(left, on[0], dealt=hot_left, copied=hot_right_only)
    right = _with_salt(right, on[0], dealt=hot_right_only, copied=hot_left)
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def with_salt_seed(rows: DataFrame) -> DataFrame:
    """Add the salt seed ``_lot`` at scan time so later joins can spread even duplicate rows."""
    return rows.withColumn("_lot", _get_salt_seed(rows))


def _get_salt_seed(rows: DataFrame) -> Column:
    """Return a per-row salt seed that is deterministic across task retries.

    Reuses ``_lot`` if present. Otherwise hashes the file path and row index when available,
    falling back to the partition ID and the row's atomic-typed columns.
    """
    if "_lot" in rows.columns:
        return col("_lot")
    metadata_attrs = rows._jdf.queryExecution().analyzed().metadataOutput()
    if (
        metadata_attrs.size() == 1
        and "row_index" in metadata_attrs.head().dataType().catalogString()
    ):
        return xxhash64("_metadata.file_path", "_metadata.row_index")
    atomic_cols = (
        rows[i]
        for i, field in enumerate(rows.schema)
        if isinstance(field.dataType, AtomicType)
    )
    return xxhash64(spark_partition_id(), *atomic_cols)


def _with_salt(
    rows: DataFrame, key: str, dealt: KeyShares, copied: KeyShares
) -> DataFrame:
    """Assign one salt to each row with a ``dealt`` key; replicate ``copied`` keys for each salt."""
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)

    def get_salt_count(shares: KeyShares) -> Column:
        case_expr = when(lit(False), 1)
        for value, share in shares.items():
            case_expr = case_expr.when(
                col(key).eqNullSafe(value), math.ceil(share * max_salts)
            )
        return case_expr.otherwise(1)

    salted_df = rows.withColumn(
        "_salt",
        pmod(_get_salt_seed(rows), get_salt_count(dealt)) if dealt else expr("0L"),
    )
    if copied:
        all_salts = sequence("_salt", col("_salt") + get_salt_count(copied) - 1)
        salted_df = salted_df.withColumn("_salt", explode(all_salts))
    return salted_df


def _compute_hot_key_shares(
    weights: Mapping[object, float], total: float, rows: DataFrame
) -> KeyShares:
    hot_threshold = total / get_shuffle_partitions(rows.sparkSession) / 2
    return {
        value: weight / total
        for value, weight in weights.items()
        if weight > hot_threshold
    }


def _is_broadcastable(rows: DataFrame) -> bool:
    return not rows.isStreaming and estimate_size_bytes(rows) <= broadcast_limit(
        rows.sparkSession
    )
