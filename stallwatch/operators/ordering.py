"""Row numbering and top-k selection for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from stallwatch.cluster.sizing import get_shuffle_partitions
from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, over
from stallwatch.operators.joins import find_hot_keys


def with_row_number(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    may_be_hot: bool = True,
) -> DataFrame:
    """Add a 1-based row number within each group of any size. ``order_by`` must have no ties.

    Regular groups use a single window. Hot groups are range-partitioned into buckets of equal size,
    which are numbered separately. Rows with a null in ``by`` get a null row number. If
    ``may_be_hot`` is false, the input is neither materialised nor checked for skew.
    """
    # Salt rows with null keys so they do not all land in one window partition.
    null_salt_sql = f"coalesce({_null_if_key_missing_sql(by, '0')}, xxhash64({', '.join(order_by)}))"
    row_number_exprs = fields(
        **{
            output_col: _null_if_key_missing_sql(
                by, f"row_number() {over([*by, null_salt_sql], order_by)}"
            )
        }
    )
    if not may_be_hot:
        return df.selectExpr("*", *row_number_exprs)
    materialized_df = materialize(df)
    group_hash = xxhash64(*by)
    hot_keys = list(
        find_hot_keys(materialized_df.withColumn("_group", group_hash), "_group")
    )
    if not hot_keys:
        return materialized_df.selectExpr("*", *row_number_exprs)

    # Fix the partition count: hot groups compress so well that AQE would otherwise coalesce them.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    ranges_df = materialized_df.filter(group_hash.isin(hot_keys)).repartitionByRange(
        2 * num_partitions, *by, *order_by
    )
    # Range boundaries are sampled, so materialise the result to keep them the same on every read.
    bucketed_df = materialize(ranges_df.withColumn("_range", spark_partition_id()))
    repartitioned_df = bucketed_df.repartition(num_partitions, *by, "_range")
    hot_df = with_bucketed_row_number(
        repartitioned_df, output_col, by, "_range", order_by
    ).drop("_range")
    return (
        materialized_df.filter(~group_hash.isin(hot_keys))
        .selectExpr("*", *row_number_exprs)
        .unionByName(hot_df)
    )


def with_bucketed_row_number(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    slice_by: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``slice_by`` and then ``order_by``.

    Rows are sorted only within each ``slice_by`` bucket. A running total of the group's bucket
    counts gives each bucket its starting offset. ``df`` is scanned twice.
    """
    bucketed_df = df.selectExpr("*", *fields(_slice=slice_by))
    bucket_keys = [*by, "_slice"]
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .selectExpr(
            *bucket_keys, *fields(_before=f"sum(count) {over(by, ['_slice'])} - count")
        )
    )
    row_number_sql = _null_if_key_missing_sql(
        bucket_keys, f"_before + row_number() {over(bucket_keys, order_by)}"
    )
    return bucketed_df.join(offsets_df, bucket_keys, "left").selectExpr(
        *df.columns, *fields(**{output_col: row_number_sql})
    )


def _null_if_key_missing_sql(by: Sequence[str], value_sql: str) -> str:
    return f"if({' AND '.join(f'{key} IS NOT NULL' for key in by)}, bigint({value_sql}), NULL)"


def top_k(
    df: DataFrame, output_col: str, by: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit both before and after the shuffle, so each task writes at most ``k``
    rows per group.
    """
    ranked_df = df.selectExpr(
        "*", *fields(**{output_col: f"row_number() {over(by, order_by)}"})
    )
    return ranked_df.filter(f"`{output_col}` <= {k}")
