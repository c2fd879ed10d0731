"""``CASE`` expression builders that map values to labels."""

from __future__ import annotations

from collections.abc import Mapping

from stallwatch.functions.columns import literal

Label = str | int


def first_match(rules: Mapping[Label, str], default: Label | None = None) -> str:
    """Return the first label whose condition is true. A null condition does not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def label_of_least(candidates: Mapping[Label, str]) -> str:
    """Return the label of the smallest of two or more expressions. Ties go to the first listed."""
    least_expr = f"least({', '.join(candidates.values())})"
    return first_match(
        {label: f"{sql} = {least_expr}" for label, sql in candidates.items()}
    )


def lookup(
    key: str, mapping: Mapping[Label, Label], default: Label | None = None
) -> str:
    """Look up ``key`` in a small constant mapping, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return (
        f"CASE {key} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )
