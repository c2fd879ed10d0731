"""Share one shuffle across a chain of operations on the same key, handling hot keys separately.

Once rows are partitioned by a key, aggregations and windows that include the key need no further
shuffle. To avoid sending all rows of a hot key to one task, hot keys go to a separate branch in
which each step pre-aggregates before it shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallwatch.operators.joins import KeySkewProbe


def make_skew_filters(
    probe: KeySkewProbe, key: str
) -> list[Callable[[DataFrame], DataFrame]]:
    """Return transforms that split a DataFrame into non-hot and, if any, hot values of ``key``.

    Every row lands in exactly one branch, along with all other rows that share its key. The non-hot
    branch is repartitioned by ``key``. Null is never treated as hot, so filter out null keys first.
    """
    hot_keys = sorted(probe.hot(key).keys() - {None})
    if not hot_keys:
        return [lambda df: df.repartition(key)]
    is_hot = col(key).isNotNull() & col(key).isin(hot_keys)
    return [
        lambda df: df.filter(~is_hot).repartition(key),
        lambda df: df.filter(is_hot),
    ]
