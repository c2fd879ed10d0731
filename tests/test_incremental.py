"""Test that incremental loads and streams match batch results despite reordering, restarts and replays."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.definitions import build_definition_sql
from stallwatch.jobs.month_close import ScoreHistory
from stallwatch.jobs.panel_loads import IncrementalPanel
from stallwatch.plans.panel import PANEL_COLUMNS
from stallwatch.sources import schemas
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import ORDER_TABLES, to_ddl
from stallwatch.streaming.alerts import alert_late_bad_reviews
from stallwatch.streaming.buyers import track_repeat_orders
from stallwatch.streaming.interventions import refresh_interventions
from stallwatch.streaming.monthly import (
    track_fulfillment,
    track_sales,
    track_satisfaction,
)
from stallwatch.streaming.progress import track_order_progress
from stallwatch.streaming.runtime import Destination, read_stream
from tests import marketplaces
from tests.comparison import assert_matches_sql, assert_same_rows

STREAMS = {
    "monthly_sales_totals": (track_sales, ["order_items"]),
    "monthly_satisfaction": (track_satisfaction, ["order_reviews"]),
    "monthly_fulfillment": (track_fulfillment, ["market_orders"]),
    "buyer_histories": (track_repeat_orders, ["market_orders"]),
    "late_bad_review_alerts": (
        alert_late_bad_reviews,
        ["market_orders", "order_reviews"],
    ),
    "current_advice": (refresh_interventions, ["order_items"]),
}


@pytest.fixture(scope="module")
def tables(data_dir):
    return marketplaces.read(Path(data_dir))


@pytest.fixture(scope="module")
def loads(tables):
    """Split the order tables randomly into three loads, so an order's rows can span all of them."""
    shuffled = {
        name: random.Random(1).sample(tables[name], len(tables[name]))
        for name in ORDER_TABLES
    }
    return [{name: rows[i::3] for name, rows in shuffled.items()} for i in range(3)]


def delete_last_commit(destination):
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = Path(destination.path("checkpoint"), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, data_dir, market, loads, tmp_path, name
):
    start_stream, sources = STREAMS[name]
    destination = Destination(str(tmp_path / "stream"))

    def process_loads(*load_indices):
        for source in sources:
            for i in load_indices:
                file = tmp_path / source / f"{i}.parquet"
                marketplaces.write_table(source, loads[i][source], file)
        streams = [
            read_stream(spark, s, str(tmp_path / s), files_per_batch=1) for s in sources
        ]
        return start_stream(*streams, market, destination).result()

    process_loads(0, 1)
    delete_last_commit(destination)
    assert_matches_sql(process_loads(2), data_dir, build_definition_sql(name))


def test_stream_with_trigger_interval_keeps_running(
    spark, data_dir, market, loads, tmp_path
):
    input_dir = tmp_path / "inbox"
    original_conf = spark.conf.getAll
    input_dir.mkdir()
    destination = Destination(
        str(tmp_path / "stream"), interval="100 milliseconds", partitions=2
    )
    stream = track_fulfillment(
        read_stream(spark, "market_orders", str(input_dir)), market, destination
    )
    try:
        assert spark.conf.getAll == original_conf
        for load_id, load in enumerate(loads):
            marketplaces.write_table(
                "market_orders", load["market_orders"], tmp_path / "upload"
            )
            (tmp_path / "upload").rename(input_dir / f"{load_id}.parquet")
            stream.query.processAllAvailable()
        assert_matches_sql(
            stream.read(), data_dir, build_definition_sql("monthly_fulfillment")
        )
    finally:
        stream.query.stop()


def test_incremental_panel_matches_batch_result_after_each_load(
    spark, tables, loads, tmp_path
):
    store_dir, first_loads = tmp_path / "store", {}
    for load_id, load in enumerate(loads, start=1):
        load_dir = marketplaces.write(tables | load, tmp_path / f"load-{load_id}")
        increment = Marketplace.from_parquet(spark, load_dir)
        IncrementalPanel(spark, str(store_dir)).apply(increment, load_id)
        panel = IncrementalPanel(spark, str(store_dir))
        if load_id == 2:
            # Simulate a job failure before the final step.
            max(store_dir.glob("panel/*/_SUCCESS")).unlink()
            with pytest.raises(ValueError, match="Load 2 was interrupted"):
                panel.apply(increment, 3)
        panel.apply(increment, load_id)

        received = marketplaces.union_marketplaces(*loads[:load_id])
        cumulative_tables = tables | {name: received[name] for name in ORDER_TABLES}
        assert_matches_sql(
            panel.read().drop("first_load"),
            marketplaces.write(cumulative_tables, tmp_path / f"so-far-{load_id}"),
            build_definition_sql("seller_month_metrics"),
        )
        for row in panel.read().collect():
            assert row.first_load == first_loads.setdefault(row[:2], load_id)


def test_month_close_is_idempotent(spark, model_dir, scored, tmp_path):
    panel = scored.select(*PANEL_COLUMNS)
    [[latest_month]] = panel.selectExpr("max(order_month)").collect()
    history = ScoreHistory(spark, str(tmp_path))
    history.close_newest_month(panel.filter(panel.order_month < latest_month))
    history.close_newest_month(panel)
    first_close_rows = history.read().collect()
    history.close_newest_month(panel)
    assert_same_rows(history.read().collect(), first_close_rows)
    assert_matches_sql(
        history.read(), model_dir, build_definition_sql("restated_scores")
    )


def test_month_close_can_be_rerun_with_late_arriving_rows(spark, scored, tmp_path):
    panel = scored.select(*PANEL_COLUMNS)
    score_cols = ("seller_id", "order_month", "health_score")
    is_late = "pmod(xxhash64(seller_id), 10) = 0"
    history = ScoreHistory(spark, str(tmp_path))
    history.close_newest_month(panel.filter(f"NOT {is_late}"))
    original_rows = history.read().select(*score_cols).collect()

    history.close_newest_month(panel)
    updated_df = history.read()
    assert_same_rows(
        updated_df.select(*score_cols).collect(), scored.select(*score_cols).collect()
    )
    assert (
        updated_df.filter("change = 'inserted'").count()
        == panel.filter(is_late).count()
        > 0
    )
    restated_df = updated_df.filter("change != 'inserted'").select(
        *score_cols[:2], "previous_score"
    )
    assert_same_rows(restated_df.collect(), original_rows)

    history.close_newest_month(panel.filter(f"NOT {is_late}"))
    assert_same_rows(history.read().select(*score_cols).collect(), original_rows)


def test_status_changes_update_order_stages_and_overdue_counts(
    spark, worked_dir, tmp_path
):
    market = Marketplace.from_parquet(spark, worked_dir)
    input_dir = str(tmp_path / "inbox")
    destination = Destination(str(tmp_path / "stream"))

    def january(day):
        return datetime(2020, 1, day)

    def process_changes(*changes):
        rows = [
            (order_id, stage, january(day), january(10))
            for order_id, stage, day in changes
        ]
        create_local_dataframe(
            spark, rows, to_ddl(schemas.STREAM_SCHEMAS["status_changes"])
        ).write.parquet(input_dir, "append")
        stream = read_stream(spark, "status_changes", input_dir)
        return sorted(
            track_order_progress(stream, market, destination).result().collect()
        )

    assert process_changes(
        ("o1", "purchased", 1), ("o2", "shipped", 10), ("o3", "purchased", 2)
    ) == [
        ("A", "purchased", 2, january(1), 0),
        ("A", "shipped", 1, january(10), 0),
        ("B", "purchased", 1, january(1), 0),
    ]
    delete_last_commit(destination)
    assert process_changes(("o1", "delivered", 11), ("o2", "approved", 3)) == [
        ("A", "delivered", 1, january(11), 0),
        ("A", "purchased", 1, january(2), 1),
        ("A", "shipped", 1, january(10), 1),
        ("B", "delivered", 1, january(11), 0),
    ]
