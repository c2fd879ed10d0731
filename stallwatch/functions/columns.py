"""Helpers for aliasing expressions and rendering SQL literals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def fields(**expressions: str) -> list[str]:
    """Alias expressions for ``selectExpr``. Later expressions may reference earlier aliases."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def measures(**expressions: str) -> list[Column]:
    """Alias aggregate expressions for ``agg``."""
    return [expr(field) for field in fields(**expressions)]


def literal(value: str | float | None) -> str:
    """Render a SQL literal. Floats become doubles, since a bare ``0.35`` parses as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def number_array(values: Iterable[float], element_type: str) -> str:
    """Build a constant, non-empty numeric array that is one plan node regardless of its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def over(partition_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause}{order_clause})"


def stacked(expressions: Mapping[str, str], key_col: str, value: str) -> str:
    """Unpivot to one row per entry, with its key in ``key_col`` and a double in ``value``."""
    pairs = ", ".join(
        f"{literal(key)}, double({sql})" for key, sql in expressions.items()
    )
    return f"stack({len(expressions)}, {pairs}) AS (`{key_col}`, `{value}`)"
