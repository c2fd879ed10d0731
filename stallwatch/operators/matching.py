"""Treatment effect estimation by coarsened exact matching (Iacus, King and Porro, 2012).

Each treated row is compared with the mean of the control rows in its stratum. This needs only
counts and sums per stratum, so it avoids a pairwise join and uses every matching control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallwatch.functions import fields, measures

_Z_95 = 1.959964


def estimate_matched_effects(
    df: DataFrame,
    by: Sequence[str],
    stratum: str,
    treated: str,
    outcome: str,
    unit: str,
) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT) for each group of ``by``.

    Args:
        df: The input, which is scanned twice. Rows with a null outcome are ignored.
        stratum: A non-null column identifying the matching stratum.
        treated: A non-null boolean column.
        unit: The column to cluster standard errors by, allowing for any dependence between rows
            of the same unit.

    Returns:
        Total and matched counts of ``treated`` rows and ``controls``, the ``naive_difference`` of
        means without matching, and the ``effect`` with its ``std_error`` and 95% confidence
        interval. The last three are null if nothing matches.
    """
    observed_df = df.filter(f"{outcome} IS NOT NULL")
    strata_df = (
        observed_df.groupBy(*by, stratum)
        .agg(
            *measures(
                _weight=f"try_divide(count_if({treated}), count_if(NOT {treated}))",
                _baseline=f"avg(if({treated}, NULL, {outcome}))",
            )
        )
        .filter("_weight > 0")
    )
    is_matched = "_weight IS NOT NULL"
    agg_exprs = {
        "treated": f"count_if({treated})",
        "controls": f"count_if(NOT {treated})",
        "matched_treated": f"count_if({treated} AND {is_matched})",
        "matched_controls": f"count_if(NOT {treated} AND {is_matched})",
        "_treated_sum": f"sum(if({treated}, {outcome}, 0))",
        "_control_sum": f"sum(if({treated}, 0, {outcome}))",
        # Control residuals sum to zero within a stratum, so they affect only the standard error.
        "_gap": f"coalesce(sum(if({treated}, 1, -_weight) * ({outcome} - _baseline)), 0)",
    }
    return (
        observed_df.join(strata_df, [*by, stratum], "left")
        .groupBy(*by, unit)
        .agg(*measures(**agg_exprs))
        .groupBy(*by)
        .agg(
            *measures(
                **{name: f"sum({name})" for name in agg_exprs},
                _gap_gap="sum(_gap * _gap)",
                _gap_count="sum(_gap * matched_treated)",
                _count_count="sum(pow(matched_treated, 2))",
            )
        )
        .selectExpr(
            *by,
            *(name for name in agg_exprs if not name.startswith("_")),
            *fields(
                naive_difference=(
                    "try_divide(_treated_sum, treated) - try_divide(_control_sum, controls)"
                ),
                effect="try_divide(_gap, matched_treated)",
                std_error=(
                    "try_divide(sqrt(abs(_gap_gap - 2 * effect * _gap_count"
                    " + effect * effect * _count_count)), matched_treated)"
                ),
                ci_low=f"effect - {_Z_95} * std_error",
                ci_high=f"effect + {_Z_95} * std_error",
            ),
        )
    )
