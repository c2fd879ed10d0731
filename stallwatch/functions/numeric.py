"""Null-preserving arithmetic expressions."""

from __future__ import annotations

from collections.abc import Mapping

from stallwatch.functions.columns import literal

TIE_DECIMALS = 9


def clip(value: str, lower: float, upper: float | None = None) -> str:
    """Clip ``value`` to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    upper_branch = (
        ""
        if upper is None
        else f" WHEN {value} > {literal(upper)} THEN {literal(upper)}"
    )
    return f"CASE WHEN {value} < {literal(lower)} THEN {literal(lower)}{upper_branch} ELSE {value} END"


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Compute the weighted sum of the expressions. The result is null if any of them is null."""
    return (
        "("
        + " + ".join(f"{literal(float(w))} * {sql}" for sql, w in weights.items())
        + ")"
    )


def money_sum(amount: str, window: str = "") -> str:
    """Sum ``amount`` exactly to the cent, regardless of row order, as a double; 0 if empty."""
    return f"coalesce(double(sum(CAST({amount} AS DECIMAL(28, 2))) {window}), 0D)"


def tie_key(value: str) -> str:
    """Convert ``value`` to an integer sort key that ignores floating-point rounding error."""
    return f"bigint(rint({value} * 1e{TIE_DECIMALS}D))"
