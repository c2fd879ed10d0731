"""Table-level and column-level profiling of the input data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.functions import fields, literal, measures
from stallwatch.operators.stacking import union_all
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import TABLE_SCHEMAS


def profile_tables(
    market: Marketplace, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> DataFrame:
    """Return each table's row count and source column count, including unused columns."""
    return union_all(
        market.table(name).agg(
            *measures(
                table_name=literal(name),
                row_count="count(*)",
                column_count=literal(len(market.as_exported(name).columns)),
            )
        )
        for name in tables
    )


def profile_columns(
    market: Marketplace, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total characters for strings.

    Values are cast to string and unpivoted into a single aggregation, so each table is read once.
    """
    table_dfs = {name: market.table(name) for name in tables}
    group_cols = ["table_name", "column_name", "is_text"]
    # Zero-count placeholder rows keep the columns of empty tables in the report.
    placeholder_df = create_local_dataframe(
        next(iter(table_dfs.values())).sparkSession,
        [
            (table, name, dtype == "string", None, 0)
            for table, df in table_dfs.items()
            for name, dtype in df.dtypes
        ],
        "table_name string, column_name string, is_text boolean, value string, copies int",
    )
    return (
        union_all(
            [placeholder_df, *(_cells(table, df) for table, df in table_dfs.items())]
        )
        .groupBy(*group_cols, "value")
        .agg(*measures(copies="sum(copies)"))
        .groupBy(*group_cols)
        .agg(
            *measures(
                row_count="sum(copies)",
                null_count="sum(if(value IS NULL, copies, 0))",
                distinct_count="count(value)",
                total_chars="if(is_text, coalesce(sum(copies * length(value)), 0), NULL)",
            )
        )
        .drop("is_text")
    )


def _cells(table: str, df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, {dtype == 'string'}, string(`{name}`)"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, is_text, value)",
        *fields(table_name=literal(table), copies="1"),
    )
