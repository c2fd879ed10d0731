"""Open and overdue orders per seller, maintained from a stream of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal, measures
from stallwatch.operators.touched import AffectedKeys
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.versioned import VersionedTable
from stallwatch.streaming.runtime import Destination, LiveTable
from stallwatch.streaming.sellers import explode_by_seller

STAGES = ("purchased", "approved", "shipped", "delivered")

_STAGES_ARRAY_SQL = f"array({', '.join(map(literal, STAGES))})"
# Group by due time so that overdue status can be computed on read, without rewriting any rows.
_DUE_GROUP_KEY = ("seller_id", "due")


def track_order_progress(
    status_changes: DataFrame, market: Marketplace, destination: Destination
) -> LiveTable:
    """Track order counts per seller and stage from the ``status_changes`` stream.

    An order's stage is the most advanced one received, regardless of arrival order. An order is
    overdue if it is undelivered and its promised time precedes the latest event time of any order.
    """
    spark = status_changes.sparkSession
    status_table = VersionedTable(
        spark, destination.path("standings"), [*_DUE_GROUP_KEY, "order_id"]
    )
    event_time_table = VersionedTable(spark, destination.path("clock"))
    counts_table = VersionedTable(spark, destination.path(), [*_DUE_GROUP_KEY, "stage"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_time_table.upsert(
            batch_df.selectExpr(*fields(latest="max(latest)")), batch_id
        )
        orders = batch_df.selectExpr(
            *("order_id", "furthest.stage", "furthest.changed_at"),
            *fields(due="coalesce(string(promised_at), '')"),
        )
        sales = materialize(explode_by_seller(orders, market))
        status_table.upsert(sales, batch_id)
        affected_keys = AffectedKeys(sales, _DUE_GROUP_KEY)
        counts_table.upsert(
            affected_keys.confirm(
                _count_orders_by_stage(status_table.read(keep=affected_keys.narrow))
            ),
            batch_id,
        )

    def read_progress() -> DataFrame:
        [[max_event_time]] = (
            event_time_table.read(as_of=max(counts_table.versions()))
            .selectExpr("string(max(latest))")
            .collect()
        )
        is_past_due = f"try_cast(due AS TIMESTAMP_NTZ) < CAST({literal(max_event_time)} AS TIMESTAMP_NTZ)"
        is_overdue = f"stage != {literal(STAGES[-1])} AND {is_past_due}"
        return (
            counts_table.read()
            .filter("orders > 0")
            .groupBy("seller_id", "stage")
            .agg(
                *measures(
                    order_count="sum(orders)",
                    oldest_since="min(since)",
                    overdue_orders=f"sum(if({is_overdue}, orders, 0))",
                )
            )
        )

    order_statuses = (
        status_changes.selectExpr(
            "*", *fields(step=f"array_position({_STAGES_ARRAY_SQL}, stage)")
        )
        .filter("step > 0 AND changed_at IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *measures(
                furthest="max(struct(step, stage, changed_at))",
                promised_at="first(promised_at)",
                latest="max(changed_at)",
            )
        )
    )
    return LiveTable(
        destination.for_each_batch(order_statuses, process_batch), read_progress
    )


def _count_orders_by_stage(order_statuses: DataFrame) -> DataFrame:
    """Count orders per due group and stage, including empty stages so stale counts reset to 0."""
    return (
        order_statuses.selectExpr(
            "* EXCEPT (stage)",
            "stage AS reached",
            f"explode({_STAGES_ARRAY_SQL}) AS stage",
        )
        .groupBy(*_DUE_GROUP_KEY, "stage")
        .agg(
            *measures(
                orders="count_if(reached = stage)",
                since="min(if(reached = stage, changed_at, NULL))",
            )
        )
    )
