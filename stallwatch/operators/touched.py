"""Filter a large history table to the keys affected by a batch, without shuffling the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from stallwatch.cluster.workspace import materialize, materialize_with_metrics
from stallwatch.functions import fields, measures
from stallwatch.operators.joins import KeySkewProbe, skew_aware_lookup_join

# Up to this many keys are also pushed down to the scan, so it can skip pages that cannot match.
MAX_PUSHED_KEYS = 1000
# About 37,000 IDs. Larger key sets are broadcast as a Bloom filter, at about one byte per key.
MAX_BROADCAST_BYTES = 2 * 2**20
# Each key sets four bits in one 64-bit word of the filter, for a false positive rate of about 3%.
_KEYS_PER_WORD = 8
_BIT_SHIFTS = (40, 46, 52, 58)
# The filter is broadcast, so its size is capped. Beyond this, the false positive rate rises instead.
_MAX_WORDS = 2**20


class AffectedKeys:
    """The distinct non-null values of the ``keys`` columns in ``batch_df``.

    The batch is read more than once. Its size determines the filtering strategy but never the
    result.
    """

    def __init__(self, batch_df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        keys_df = batch_df.select(*keys).dropna()
        key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
        key_bytes = " + ".join(f"24 + octet_length(string({key}))" for key in keys)
        key_count, avg_bytes = keys_df.selectExpr(
            f"approx_count_distinct({key_hash})", f"avg({key_bytes})"
        ).head()
        self._values = keys_df.distinct()
        self._is_small = key_count * (avg_bytes or 0) <= MAX_BROADCAST_BYTES
        self._pushed = lit(True)
        if self._is_small:
            self._filter, metrics = materialize_with_metrics(
                self._values, count="count(*)"
            )
            self._passes = self._keys
            supports_pushdown = keys_df.dtypes[0][1] in ("string", "bigint")
            if 0 < metrics["count"] <= MAX_PUSHED_KEYS and supports_pushdown:
                first_key_values = {
                    value for [value] in self._filter.select(keys[0]).collect()
                }
                self._pushed = col(keys[0]).isin(*first_key_values)
        else:
            word_index = (
                f"pmod({key_hash}, {min(_MAX_WORDS, key_count // _KEYS_PER_WORD + 1)})"
            )
            bitmask = " | ".join(
                f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
            self._filter = materialize(
                keys_df.selectExpr(*fields(_word=word_index, _bits=bitmask))
                .groupBy("_word")
                .agg(*measures(_bits="bit_or(_bits)"))
            )
            self._passes = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")

    def keep(self, history_df: DataFrame) -> DataFrame:
        """Return the rows of ``history_df`` whose key occurs in the batch."""
        candidates_df = self.narrow(history_df)
        return self.confirm(candidates_df, KeySkewProbe(candidates_df, self._keys[0]))

    def narrow(self, history_df: DataFrame) -> DataFrame:
        """Pre-filter ``history_df`` to a superset of the result of ``keep``, without a shuffle.

        A few false positive keys may pass, each with all of its rows.
        """
        candidates_df = history_df.filter(self._pushed).join(
            broadcast(self._filter), self._passes, "semi"
        )
        return candidates_df.select(*history_df.columns)

    def confirm(
        self, rows: DataFrame, keys_like: KeySkewProbe | None = None
    ) -> DataFrame:
        """Remove false positive keys from ``rows``, which must derive from the output of ``narrow``.

        This is cheapest after the rows are grouped by the keys. Pass a skew probe as ``keys_like``
        if a key may be hot.
        """
        if self._is_small:
            return rows
        if keys_like:
            matched_df = skew_aware_lookup_join(
                rows, self._values, self._keys, "semi", keys_like=keys_like
            )
        else:
            matched_df = rows.join(self._values, self._keys, "semi")
        return matched_df.select(*rows.columns)
