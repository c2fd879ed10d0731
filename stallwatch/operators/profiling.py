"""Summary statistics and pairwise correlations for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.functions import clip, fields, finite_or_null, literal, measures
from stallwatch.operators.quantiles import describe_groups

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_numeric_values(
    values_df: DataFrame, variables: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per variable.

    ``values_df`` is in long format, with columns ``variable`` and ``value``. Any of ``variables``
    with no values still gets a row, with a count of 0.
    """
    variables_df = create_local_dataframe(
        values_df.sparkSession, [[name] for name in variables], "variable string"
    )
    padded_df = values_df.selectExpr(
        "variable", "value", *fields(weight=weight)
    ).unionByName(
        variables_df.selectExpr("variable", *fields(value="double(NULL)", weight="1"))
    )
    return describe_groups(
        padded_df, ["variable"], "value", QUARTILES, "weight"
    ).selectExpr(
        "variable",
        "value_count",
        *fields(
            # Report a centred variable's mean as exactly 0 despite floating-point error.
            mean_value="if(abs(mean_value) <= 1e-12, 0D, mean_value)",
            std_dev="CASE WHEN value_count > 1 THEN sqrt(scatter / (value_count - 1)) END",
        ),
        "min_value",
        *QUARTILES,
        "max_value",
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of ``columns`` in one aggregation.

    Each pair uses the rows where both values are non-null and finite. The correlation is null if
    either column is constant on those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    agg_exprs = {f"_pair_{i}": _correlation_sql(a, b) for i, (a, b) in enumerate(pairs)}
    stack_rows = [
        f"{literal(first)}, {literal(second)}, _pair_{i}.pair_count, _pair_{i}.correlation"
        for i, (a, b) in enumerate(pairs)
        for first, second in dict.fromkeys([(a, b), (b, a)])
    ]
    return (
        df.selectExpr(*fields(**{name: finite_or_null(name) for name in columns}))
        .agg(*measures(**agg_exprs))
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
            " AS (variable_a, variable_b, pair_count, correlation)"
        )
    )


def _correlation_sql(a: str, b: str) -> str:
    def has_variance_sql(column: str, other_column: str) -> str:
        paired_value_sql = f"if({other_column} IS NOT NULL, {column}, NULL)"
        return f"min({paired_value_sql}) < max({paired_value_sql})"

    # Computed manually because corr() fails on a constant column, even when its result is unused.
    ratio_sql = (
        f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))"
    )
    pearson_sql = "1D" if a == b else clip(ratio_sql, -1, 1)
    return (
        f"struct(regr_count({a}, {b}) AS pair_count,"
        f" CASE WHEN {has_variance_sql(a, b)} AND {has_variance_sql(b, a)} THEN {pearson_sql} END AS correlation)"
    )
