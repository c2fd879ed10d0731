"""Exact and approximate quantiles of groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in the memory of one
task. These operators never do, so a single group can span the whole table.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row

from stallwatch.functions import (
    fields,
    finite_or_null,
    literal,
    measures,
    number_array,
    over,
)

# Buckets are uniform in ln(1 + |value|): 0.0002 wide near zero and 0.02% wide far from it. They
# require no scan of the data, and 170,000 of them cover all numbers below a billion.
_BUCKETS_PER_LOG_UNIT = 4096
_BUCKET_SQL = f"coalesce(bigint(sign(_value) * floor(log1p(abs(_value)) * {_BUCKETS_PER_LOG_UNIT})), 0)"
_BUCKET_EDGE_SQL = f"(sign(_bucket) * expm1(abs(_bucket) / {_BUCKETS_PER_LOG_UNIT}))"

_MEDIAN_BOUNDS_ACCURACY = 2000
MAX_COLLECTED_TALLIES = 50_000


def describe_groups(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute exact summary statistics and quantiles of ``value`` for each group.

    Equal values are pre-aggregated before the first shuffle, so a frequent value becomes one row.
    A histogram of the counts locates the buckets with the target ranks, and only those are sorted.

    Args:
        by: Grouping columns, which must not contain nulls.
        quantiles: Maps each output column to a probability. The quantile lies at position
            ``probability * (n - 1)`` of the sorted values, with linear interpolation.
        weight: SQL expression for each row's frequency weight, a positive integer.

    Returns:
        The grouping columns, ``value_count``, ``missing_count`` (null or non-finite),
        ``mean_value``, ``scatter`` (the sum of squared deviations), ``min_value``, ``max_value``
        and the quantiles.
    """
    value_counts = (
        rows.selectExpr(*by, *fields(_value=finite_or_null(value), _weight=weight))
        .groupBy(*by, "_value")
        .agg(*measures(_rows="sum(_weight)"))
        .selectExpr(
            "*", *fields(_bucket=_BUCKET_SQL, _ties="if(_value IS NULL, 0, _rows)")
        )
    )
    positions = {
        name: f"({literal(p)} * (value_count - 1))" for name, p in quantiles.items()
    }
    rank_filters = [
        f"(_before <= ceil({pos}) AND floor({pos}) < _before + _size)"
        for pos in positions.values()
    ]
    target_buckets = _build_histogram(value_counts, by).filter(
        " OR ".join(["value_count = 0", *rank_filters])
    )

    # The window reuses the join's partitioning.
    bucket_keys = [*by, "_bucket"]
    return (
        value_counts.join(target_buckets.hint("shuffle_hash"), bucket_keys)
        .selectExpr(
            "*",
            *fields(_through=f"_before + sum(_ties) {over(bucket_keys, ['_value'])}"),
        )
        .groupBy(*by, "value_count")
        .agg(
            *measures(
                missing_count="max(missing_count)",
                mean_value="max(mean_value)",
                scatter="if(max(min_value) = max(max_value), 0D, abs(max(scatter)))",
                min_value="max(min_value)",
                max_value="max(max_value)",
                **{name: _interpolate_sql(pos) for name, pos in positions.items()},
            )
        )
    )


def exact_median(
    rows: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return one row per group, with the median of ``value`` in column ``name``."""
    return describe_groups(rows, by, value, {name: 0.5}).select(*by, name)


def cumulative_medians(
    rows: DataFrame, series: str, period: str, period_count: int, value: str
) -> DataFrame:
    """Compute the exact cumulative ``median`` of each series up to each period, inclusive.

    Periods are numbered from 0 and returned in the ``through`` column. Only the histogram, whose
    size does not grow with the row count, is replicated to later periods. A value is processed
    again only for the periods whose median falls in its bucket.
    """
    value_counts = (
        rows.selectExpr(series, period, *fields(_value=finite_or_null(value)))
        .filter("_value IS NOT NULL")
        .groupBy(series, period, "_value")
        .agg(*measures(_ties="count(*)"))
        .selectExpr("*", *fields(_bucket=_BUCKET_SQL))
    )
    group_keys = [series, "through"]
    median_pos = "((value_count - 1) / 2)"
    target_buckets = (
        value_counts.groupBy(series, period, "_bucket")
        .agg(*measures(_size="sum(_ties)"))
        .selectExpr("*", f"explode(sequence({period}, {period_count - 1})) AS through")
        .groupBy(*group_keys, "_bucket")
        .agg(*measures(_size="sum(_size)"))
        .selectExpr(
            "*",
            *fields(
                _before=f"sum(_size) {over(group_keys, ['_bucket'])} - _size",
                value_count=f"sum(_size) {over(group_keys)}",
            ),
        )
        .filter(
            f"_before <= ceil({median_pos}) AND floor({median_pos}) < _before + _size"
        )
    )
    cumulative_count = (
        f"_before + sum(_ties) {over([*group_keys, '_bucket'], ['_value'])}"
    )
    return (
        value_counts.join(target_buckets.hint("shuffle_hash"), [series, "_bucket"])
        .filter(f"{period} <= through")
        .selectExpr("*", *fields(_through=cumulative_count))
        .groupBy(*group_keys, "value_count")
        .agg(*measures(median=_interpolate_sql(median_pos)))
        .drop("value_count")
    )


def _build_histogram(value_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per bucket with its size, preceding row count and group-level statistics."""
    # Measure deviations from the bucket edge first to avoid catastrophic cancellation.
    offset = f"(_value - {_BUCKET_EDGE_SQL})"
    shift = f"({_BUCKET_EDGE_SQL} - mean_value)"
    window = over(by)
    return (
        value_counts.groupBy(*by, "_bucket")
        .agg(
            *measures(
                _size="sum(_ties)",
                _missing="sum(_rows - _ties)",
                _linear=f"sum(_ties * {offset})",
                _square=f"sum(_ties * {offset} * {offset})",
                _least="min(_value)",
                _greatest="max(_value)",
            )
        )
        .selectExpr(
            "*",
            *fields(
                _before=f"sum(_size) {over(by, ['_bucket'])} - _size",
                value_count=f"sum(_size) {window}",
                missing_count=f"sum(_missing) {window}",
                mean_value=(
                    f"try_divide(sum(_linear + _size * {_BUCKET_EDGE_SQL}) {window}, sum(_size) {window})"
                ),
                min_value=f"min(_least) {window}",
                max_value=f"max(_greatest) {window}",
            ),
        )
        .selectExpr(
            "*",
            *fields(
                scatter=f"sum(_square + {shift} * (2 * _linear + _size * {shift})) {window}"
            ),
        )
    )


def _interpolate_sql(position: str) -> str:
    lower = f"min(if(_through > floor({position}), _value, NULL))"
    upper = f"min(if(_through > ceil({position}), _value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def median_bounds_sql(value: str) -> str:
    """Return a SQL aggregate for two values, close in rank, that are guaranteed to bound the median.

    It can be added to any other aggregation. Pass the results to ``exact_medians_within_bounds``.
    """
    margin = 2 / _MEDIAN_BOUNDS_ACCURACY
    bounds = f"percentile_approx({value}, array({0.5 - margin}, {0.5 + margin}), {_MEDIAN_BOUNDS_ACCURACY})"
    return f"struct({bounds}[0] AS low, {bounds}[1] AS high, count({value}) AS size)"


def exact_medians_within_bounds(
    rows: DataFrame, series: str, value: str, bounds: Mapping[int, Row]
) -> dict[int, float]:
    """Compute the exact median of each series whose index is a key of ``bounds``.

    Clamping values to the bounds preserves the median and leaves few distinct values. If there are
    guaranteed to be at most ``MAX_COLLECTED_TALLIES``, their counts are collected to the driver in
    one short pass. Otherwise the computation stays distributed.
    """
    medians = {
        series_id: interval.low
        for series_id, interval in bounds.items()
        if interval.low == interval.high
    }
    unresolved = {
        series_id: interval
        for series_id, interval in bounds.items()
        if series_id not in medians
    }
    if not unresolved:
        return medians

    def bound_sql(name: str) -> str:
        limits = (
            unresolved[i][name] if i in unresolved else 0.0
            for i in range(max(unresolved) + 1)
        )
        return f"{number_array(limits, 'double')}[{series}]"

    clamped_df = rows.filter(
        f"{value} IS NOT NULL AND {series} IN ({', '.join(map(str, unresolved))})"
    ).selectExpr(
        series,
        *fields(
            _value=f"least(greatest({value}, {bound_sql('low')}), {bound_sql('high')})"
        ),
    )

    # Each bound targets a rank two sketch errors from the median and can be off by one more.
    max_distinct = sum(
        6 * interval.size / _MEDIAN_BOUNDS_ACCURACY + 4
        for interval in unresolved.values()
    )
    if max_distinct > MAX_COLLECTED_TALLIES:
        return medians | dict(
            exact_median(clamped_df, [series], "_value", "median").collect()
        )

    value_counts = sorted(clamped_df.groupBy(series, "_value").count().collect())
    for series_id, group in groupby(value_counts, key=itemgetter(0)):
        _, values, counts = zip(*group, strict=True)
        cumulative_counts = list(accumulate(counts))
        median_positions = (
            (cumulative_counts[-1] - 1) // 2,
            cumulative_counts[-1] // 2,
        )
        medians[series_id] = (
            sum(
                values[bisect_right(cumulative_counts, pos)] for pos in median_positions
            )
            / 2
        )
    return medians


def approximate_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate weighted quantiles in one pass that shuffles only sketches.

    Spark's sketch does not support weights, and repeating each row ``weight`` times could be
    quadratic. Instead, each weight is decomposed into powers of two, each power gets its own
    sketch, and evenly spaced quantiles of those sketches approximate the rows.

    Returns:
        For each group with at least one finite value: the exact ``value_count``, ``min_value`` and
        ``max_value``, and each quantile with a rank error of at most ``rank_error * value_count``.
    """
    # The grid spacing uses half of the error budget, and the sketch a quarter.
    point_count = math.ceil(1 / rank_error)
    grid = number_array(((i + 0.5) / point_count for i in range(point_count)), "double")
    points = (
        rows.selectExpr(
            *by, *fields(_value=finite_or_null(value), _weight=f"bigint({weight})")
        )
        .filter("_value IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, length(bin(_weight)) - 1)) AS _bit")
        .filter("getbit(_weight, _bit) = 1")
        .groupBy(*by, "_bit")
        .agg(
            *measures(
                _mass="shiftleft(count(*), _bit)",
                _least="min(_value)",
                _greatest="max(_value)",
                _points=f"percentile_approx(_value, {grid}, {4 * point_count})",
            )
        )
        .selectExpr(
            *by,
            "_mass",
            "_least",
            "_greatest",
            "posexplode(_points) AS (_index, _value)",
        )
    )
    cdf = f"sum(_mass) {over(by, ['_value'])} / sum(_mass) {over(by)}"
    return (
        points.selectExpr("*", *fields(_share=cdf))
        .groupBy(*by)
        .agg(
            *measures(
                value_count="sum(if(_index = 0, _mass, 0))",
                min_value="min(_least)",
                **{
                    name: f"min(if(_share >= {literal(float(p))}, _value, NULL))"
                    for name, p in quantiles.items()
                },
                max_value="max(_greatest)",
            )
        )
    )
