"""Grouped aggregation that also returns each group's mode (most frequent label)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stallwatch.functions import literal, measures


def aggregate_with_mode(
    df: DataFrame,
    by: Sequence[str],
    agg_exprs: Mapping[str, str],
    label: str,
    default: str,
    votes: str = "count(*)",
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with ``agg_exprs`` and the most frequent non-null ``label``.

    Ties go to the lowest label, and groups with only null labels get ``default``. Frequencies are
    counted with a regular aggregation, which can spill to disk, instead of Spark's ``mode``, which
    keeps a serialised hash map for every group.

    Args:
        agg_exprs: Aggregates that are additive across a group's labels, such as sums and counts.
        votes: The aggregate expression that computes a label's frequency.
        gather_by: A subset of ``by`` to repartition the label counts by, if the next step needs
            that partitioning.
    """
    label_counts_df = df.groupBy(*by, label).agg(*measures(_votes=votes, **agg_exprs))
    # Each group now has one row per label, so partial aggregation before the shuffle gains little.
    repartitioned_df = label_counts_df.repartition(*(gather_by or by))
    mode_sql = (
        f"min(if({label} IS NOT NULL, struct(-_votes, {label} AS label), NULL)).label"
    )
    return repartitioned_df.groupBy(*by).agg(
        *measures(
            **{name: f"sum({name})" for name in agg_exprs},
            **{label: f"coalesce({mode_sql}, {literal(default)})"},
        )
    )
