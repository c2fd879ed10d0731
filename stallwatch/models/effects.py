"""Regression estimates in business terms."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal, lookup
from stallwatch.models.regressions import (
    ESTIMATE_COLUMNS,
    HEALTH_MODEL,
    REPEAT_MODEL,
    REVIEW_MODEL,
    estimate_drivers,
    fit_regressions,
)
from stallwatch.plans.snapshot import build_latest_snapshot

REGRESSION_COLUMNS = ESTIMATE_COLUMNS | {"interpretation": "string"}


class _EffectFormat(NamedTuple):
    """Display format for a model's coefficients: subject, unit, scale factor and precision."""

    subject: str
    unit: str
    scale: int
    decimals: int


_EFFECT_FORMATS = {
    REVIEW_MODEL: _EffectFormat("Reviews", "review points", scale=1, decimals=3),
    REPEAT_MODEL: _EffectFormat(
        "Repeat buying", "percentage points", scale=100, decimals=2
    ),
    HEALTH_MODEL: _EffectFormat("Health", "health points", scale=1, decimals=2),
}
# Terms that a seller can act on, mapped to the label for a one-unit increase.
_TERM_UNITS = {"avg_late_days": "late day", "avg_review_score": "review point"}
_CONTROL_INTERPRETATION = (
    "This term is a control: it is held fixed while the main effects are measured."
)


def summarize_regressions(scored_df: DataFrame) -> DataFrame:
    """Return each model's numeric terms with robust standard errors and an interpretation."""
    return with_interpretations(estimate_drivers(scored_df)).select(*REGRESSION_COLUMNS)


def with_interpretations(estimates_df: DataFrame) -> DataFrame:
    """Add ``effect``, ``unit`` and ``interpretation``. The first two are null for controls."""
    term_unit = lookup("term", _TERM_UNITS)
    branches = []
    for model, (subject, unit, scale, decimals) in _EFFECT_FORMATS.items():
        effect = f"round({scale} * coefficient, {decimals})"
        template = f"{subject}: %.{decimals}f {unit} are associated with one more %s."
        branches.append(
            f"WHEN model = {literal(model)} AND {term_unit} IS NOT NULL THEN"
            f" struct({effect} AS effect, {literal(unit)} AS unit,"
            f" format_string({literal(template)}, {effect}, {term_unit}) AS sentence)"
        )
    return estimates_df.selectExpr(
        "*",
        *fields(
            _told=f"CASE {' '.join(branches)} END",
            effect="_told.effect",
            unit="_told.unit",
            interpretation=f"coalesce(_told.sentence, {literal(_CONTROL_INTERPRETATION)})",
        ),
    ).drop("_told")


def select_headline_effects(regressions_df: DataFrame) -> DataFrame:
    """Select the effects of lateness on reviews, and of lateness, reviews and growth on health."""
    return regressions_df.filter(
        f"model IN ({literal(REVIEW_MODEL)}, {literal(HEALTH_MODEL)})"
        " AND term IN ('avg_late_days', 'avg_review_score', 'gmv_momentum')"
    ).select("model", "term", "coefficient", "p_value", "interpretation")


def estimate_on_time_gains(scored_df: DataFrame) -> DataFrame:
    """Estimate the review and health gains associated with on-time delivery, per late seller."""
    materialized_df = materialize(scored_df)
    fits = fit_regressions(materialized_df).fits

    def gain_sql(model: str) -> str:
        gain_per_day = (
            -fits[model].coefficients["avg_late_days"] if model in fits else None
        )
        return f"avg_late_days * {literal(gain_per_day)}"

    return (
        build_latest_snapshot(materialized_df)
        .filter("avg_late_days > 0")
        .selectExpr(
            "seller_id",
            "order_month",
            "avg_late_days",
            "health_score",
            "lifetime_gmv",
            *fields(
                review_gain=gain_sql(REVIEW_MODEL), health_gain=gain_sql(HEALTH_MODEL)
            ),
        )
    )
