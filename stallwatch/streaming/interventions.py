"""Recommended action and priority per seller, refreshed after each micro-batch of line items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.plans.incremental import IncrementalSalesTable
from stallwatch.plans.panel import PANEL_KEY
from stallwatch.plans.scores import score_panel
from stallwatch.plans.snapshot import (
    RECOMMENDATION_COLUMNS,
    build_latest_snapshot,
    with_playbook,
)
from stallwatch.policy import PLAYBOOK, SCORECARD, Playbook, Scorecard
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.versioned import VersionedTable
from stallwatch.streaming.runtime import Destination, LiveTable


def refresh_interventions(
    lines: DataFrame,
    market: Marketplace,
    destination: Destination,
    scorecard: Scorecard = SCORECARD,
    playbook: Playbook = PLAYBOOK,
    kept_copies: int = 3,
) -> LiveTable:
    """Publish a full snapshot with one row per seller after every micro-batch.

    Metrics are recomputed only for the sellers in the batch. Ranks span all sellers, so scores are
    then recomputed over the stored panel and may change for sellers outside the batch.
    Each run retains the last ``kept_copies`` snapshots it published, for in-flight readers.
    """
    spark = lines.sparkSession
    items_table = VersionedTable(
        spark, destination.path("order_items"), sort_by=["order_id"]
    )
    sales_table = IncrementalSalesTable(
        spark, destination.path("sales"), categories=False
    )
    panel_table = VersionedTable(spark, destination.path("panel"), PANEL_KEY)
    output_table = VersionedTable(spark, destination.path())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        items_table.upsert(batch_df, batch_id)
        updated_months = sales_table.revise(
            market.with_tables(order_items=items_table.read()), batch_df, batch_id
        )
        required_columns = dict.fromkeys(
            [*PANEL_KEY, "gmv", "order_count", *scorecard.metrics]
        )
        panel_table.upsert(updated_months.select(*required_columns), batch_id)
        sellers = with_playbook(
            build_latest_snapshot(score_panel(panel_table.read(), scorecard)), playbook
        )
        output_table.replace(
            sellers.select(*RECOMMENDATION_COLUMNS, "lifetime_gmv"), batch_id
        )
        output_table.retire_copies(kept_copies)

    return LiveTable(
        destination.for_each_batch(lines, process_batch), output_table.read
    )
