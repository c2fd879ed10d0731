"""Maintain the monthly panel from incremental loads of orders, order lines and reviews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster import filesystem
from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.cluster.workspace import materialize, scratch_scope
from stallwatch.functions import fields
from stallwatch.operators.stacking import union_all
from stallwatch.operators.touched import AffectedKeys
from stallwatch.plans.incremental import IncrementalSalesTable
from stallwatch.plans.panel import PANEL_COLUMNS, PANEL_KEY, with_seller_location
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import ORDER_TABLES
from stallwatch.sources.versioned import VersionedTable


class IncrementalPanel:
    """The monthly panel over all data loaded so far, stored under ``base_dir``.

    All loaded rows are retained, so an order line or review that arrives before its order is
    counted once the order arrives. Loads are idempotent: each step is versioned by load number and
    skipped if that version exists. To recover from an interruption, apply the same load again.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._received = {
            name: VersionedTable(
                spark, filesystem.join(base_dir, name), sort_by=["order_id"]
            )
            for name in ORDER_TABLES
        }
        self._ledger = IncrementalSalesTable(spark, filesystem.join(base_dir, "sales"))
        self._panel = VersionedTable(
            spark, filesystem.join(base_dir, "panel"), PANEL_KEY
        )

    def read(self) -> DataFrame:
        """Return the panel with ``first_load``, the load that first created each seller-month."""
        return self._panel.read()

    def apply(self, load: Marketplace, load_number: int) -> None:
        """Ingest new orders, lines and reviews. The other four tables must be full snapshots."""
        applied_loads = self._panel.versions()
        if load_number in applied_loads:
            return
        raw_tables = self._received.items()
        started_loads = {
            version for _, table in raw_tables for version in table.versions()
        }
        if incomplete_loads := started_loads - {load_number, *applied_loads}:
            raise ValueError(
                f"Load {min(incomplete_loads)} was interrupted. Apply it again first."
            )

        run_concurrently(
            self._spark,
            [
                partial(table.upsert, load.table(name), load_number)
                for name, table in raw_tables
            ],
        )
        cumulative_data = load.with_tables(
            **{name: table.read() for name, table in raw_tables}
        )
        affected_order_ids = union_all(
            table.written_in(load_number).select("order_id") for _, table in raw_tables
        )
        with scratch_scope(self._spark):
            monthly_df = self._ledger.revise(
                cumulative_data, affected_order_ids, load_number
            )
            updates_df = with_seller_location(monthly_df, load.sellers).selectExpr(
                *PANEL_COLUMNS, *fields(first_load=f"int({load_number})")
            )
            self._panel.upsert(
                (
                    self._differences(materialize(updates_df))
                    if applied_loads
                    else updates_df
                ),
                load_number,
            )

    def _differences(self, updates_df: DataFrame) -> DataFrame:
        """Return new and changed rows. Changed rows keep their original ``first_load``."""
        row_struct = f"struct({', '.join(PANEL_COLUMNS)})"
        affected_df = self._panel.read(
            keep=AffectedKeys(updates_df, ["seller_id"]).narrow
        )
        stored_df = affected_df.selectExpr(
            *PANEL_KEY, *fields(_stored=row_struct, _first="first_load")
        )
        return (
            updates_df.join(stored_df, list(PANEL_KEY), "left")
            .filter(f"NOT _stored <=> {row_struct}")
            .selectExpr(
                *PANEL_COLUMNS, *fields(first_load="coalesce(_first, first_load)")
            )
        )
