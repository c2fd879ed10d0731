"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from stallwatch.cluster.sizing import estimate_size_bytes
from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.llm.batches import lengths_to_offsets

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_MIN_FILE_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**19


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small for its scan to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if not _MIN_BYTES_PER_TASK < size_bytes < num_cores * _MIN_FILE_SPLIT_BYTES:
        return df
    return df.repartition(min(num_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)))


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string and replace malformed UTF-8, which Arrow would otherwise reject."""
    return make_valid_utf8(named(name).cast("string"))


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def with_running_total(
    df: DataFrame, name: str, amount: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows, using a single range shuffle.

    Each task sums its own partition, and only one total per partition is collected to the driver.
    ``df`` is scanned twice, so it should be a materialized table or a cheap projection of one.
    """

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            prefix_sums = total + lengths_to_offsets(batch["_amount"].to_numpy())
            total = prefix_sums[-1]
            yield batch.append_column("_before", pa.array(prefix_sums[:-1]))

    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_amount": amount.cast("long"), "_range": spark_partition_id()})
    )
    schema = StructType([*partitioned_df.schema, StructField("_before", LongType())])
    prefix_sums_df = materialize(partitioned_df.mapInArrow(add_prefix_sums, schema))
    partition_totals = dict(
        sorted(prefix_sums_df.groupBy("_range").sum("_amount").collect())
    )
    offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0), strict=False
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _start bigint"
    )
    return prefix_sums_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_start") + col("_before")).alias(name)
    )


def sum_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting integer arrays of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, filter(len, batches)), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, amount bigint")
    counts = np.zeros(size, np.int64)
    for index, amount in partial_sums_df.groupBy("cell").sum("amount").collect():
        counts[index] = amount
    return counts
