"""Export individual tables to downstream systems and read them back as those systems would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields
from stallwatch.operators.ordering import with_bucketed_row_number
from stallwatch.plans.panel import PANEL_COLUMNS, PANEL_KEY
from stallwatch.reports.dashboard import list_interventions
from stallwatch.sources.files import (
    NULL_TOKENS,
    read_csv,
    read_json,
    write_csv,
    write_json,
    write_parquet,
)
from stallwatch.sources.schemas import TABLE_SCHEMAS

SNAPSHOT_SCHEMA = {
    "seller_id": "string",
    "seller_city": "string",
    "primary_category": "string",
    "order_month_str": "string",
    "on_time_rate": "double",
    "avg_review_score": "double",
    "health_score": "double",
    "health_score_delta": "double",
    "lifetime_gmv": "double",
    "lifetime_orders": "bigint",
}


def export_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as globally sorted CSV and read it back with a ``row_position`` column."""
    write_csv(panel.select(*PANEL_COLUMNS), path, PANEL_KEY)
    exported_df = read_csv(panel.sparkSession, path, PANEL_COLUMNS, file_column="_file")
    # Each file is read sequentially by a single task, so IDs increase with position in the file.
    indexed_df = materialize(
        exported_df.selectExpr("*", *fields(_place="monotonically_increasing_id()"))
    )
    numbered_df = with_bucketed_row_number(
        indexed_df, "row_position", by=[], slice_by="_file", order_by=["_place"]
    )
    return numbered_df.drop("_file", "_place")


def export_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per seller and read each back with its raw JSON and null count."""
    write_json(snapshot.select(*SNAPSHOT_SCHEMA), path)
    values_expr = "map_values(from_json(record, 'map<string, string>'))"
    return read_json(snapshot.sparkSession, path, SNAPSHOT_SCHEMA).selectExpr(
        *SNAPSHOT_SCHEMA,
        *fields(null_fields=f"size(filter({values_expr}, value -> value IS NULL))"),
        "record",
    )


def export_interventions(segments: DataFrame, path: str) -> DataFrame:
    """Write the intervention list as CSV and return it."""
    interventions = list_interventions(segments)
    write_csv(interventions, path, ["seller_id"])
    return interventions


def ingest_reviews(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load a review CSV export with multiline comments and embedded quotes into a Parquet table."""
    reviews = read_csv(
        spark, csv_path, TABLE_SCHEMAS["order_reviews"], null_tokens=NULL_TOKENS
    )
    return write_parquet(reviews, table_path)
