"""Test bounds on shuffle, write and broadcast volume."""

import pytest

from stallwatch.cluster import sizing, workspace
from stallwatch.definitions import build_definition_sql
from stallwatch.jobs.panel_loads import IncrementalPanel
from stallwatch.operators import touched
from stallwatch.plans.panel import build_panel
from stallwatch.plans.scores import score_panel
from stallwatch.sources import files
from stallwatch.sources.marketplace import Marketplace
from stallwatch.streaming.runtime import Destination
from stallwatch.streaming.sellers import explode_by_seller
from tests import marketplaces
from tests.comparison import assert_matches_sql
from tests.stages import watch_stages
from tests.test_scale import (
    SMALL_CLUSTER_CONF,
    ROWS,
    get_final_plan,
    make_skewed_market,
)


@pytest.fixture
def base(spark, worked_dir):
    return Marketplace.from_parquet(spark, worked_dir)


def make_random_ids_df(spark, num_rows, column_name="key"):
    return spark.range(0, num_rows, numPartitions=4).selectExpr(
        f"md5(string(id)) AS {column_name}"
    )


@pytest.mark.parametrize("hot", [None, "seller_id"])
def test_panel_reuses_shuffles_and_avoids_partition_skew(spark, base, configure, hot):
    market = make_skewed_market(spark, base, hot)
    configure(SMALL_CLUSTER_CONF)
    with watch_stages(spark) as stages:
        panel_df = workspace.materialize(build_panel(market))
    assert panel_df.selectExpr("sum(order_count)").first()[0] == ROWS
    assert sum(stage.rows_shuffled for stage in stages) < 7 * ROWS
    assert max(stage.most_rows_fetched for stage in stages) < 0.3 * ROWS


@pytest.mark.parametrize("partitions", ["2", "12"])
def test_panel_matches_definition_regardless_of_hot_keys(
    spark, configure, tmp_path, partitions
):
    input_dir = marketplaces.write(marketplaces.make_edge_case_tables(), tmp_path)
    configure(SMALL_CLUSTER_CONF | {"spark.sql.shuffle.partitions": partitions})
    panel_df = build_panel(Marketplace.from_parquet(spark, input_dir))
    assert_matches_sql(
        panel_df, input_dir, build_definition_sql("seller_month_metrics")
    )


def test_exports_cached_sorted_dataframe_without_shuffle(spark, tmp_path):
    sorted_df = (
        make_random_ids_df(spark, 500)
        .repartitionByRange(3, "key")
        .sortWithinPartitions("key")
    )
    with workspace.cached(sorted_df), watch_stages(spark) as stages:
        files.write_csv(sorted_df, str(tmp_path), ["key"])
    keys = [
        key
        for part in sorted(tmp_path.glob("part-*"))
        for key in part.read_text().split()[1:]
    ]
    assert (len(keys), keys) == (500, sorted(keys))
    assert not any(stage.rows_shuffled for stage in stages)
    assert not sorted_df.is_cached


def test_staged_ids_are_compressed(spark):
    market = Marketplace.from_frames(
        sellers=make_random_ids_df(spark, ROWS, "seller_id")
    )
    assert sizing.estimate_size_bytes(market.staged(["sellers"]).sellers) < 22 * ROWS


def test_compressed_csv_round_trip(spark, tmp_path):
    source_df = workspace.create_local_dataframe(
        spark, [('two\r\n"lines"', 1), (None, 2)], "text string, n int"
    )
    files.write_csv(source_df, str(tmp_path), compression="gzip")
    loaded_df = files.read_csv(spark, str(tmp_path), dict(source_df.dtypes))
    assert {part.suffix for part in tmp_path.glob("part-*")} == {".gz"}
    assert loaded_df.orderBy("n").collect() == source_df.collect()


def test_small_incremental_load_does_not_shuffle_all_accounts(
    spark, base, configure, tmp_path
):
    inactive_df = make_random_ids_df(spark, ROWS, "customer_id")
    accounts_df = workspace.materialize(
        base.accounts.unionByName(inactive_df, allowMissingColumns=True)
    )
    configure(SMALL_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "2"})
    with watch_stages(spark) as stages:
        IncrementalPanel(spark, str(tmp_path)).apply(
            base.with_tables(buyer_accounts=accounts_df), 1
        )
    assert 0 < sum(stage.rows_shuffled for stage in stages) < ROWS / 20


def test_rescoring_shuffles_once_to_rank_and_once_by_seller(base, capsys):
    assert (
        get_final_plan(score_panel(build_panel(base)), capsys).count("Exchange ") == 2
    )


def test_large_batch_filters_history_without_broadcasting_keys(spark, configure):
    batch_df, history_df = (
        workspace.materialize(make_random_ids_df(spark, n * ROWS)) for n in (2, 6)
    )
    configure(SMALL_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "2"})
    with watch_stages(spark) as stages:
        affected_keys = touched.AffectedKeys(batch_df, ["key"])
        matched_df = workspace.materialize(affected_keys.keep(history_df))
    assert sum(stage.result_bytes for stage in stages) < 8 * batch_df.count()
    assert (
        matched_df.count() == matched_df.intersect(batch_df).count() == batch_df.count()
    )
    assert affected_keys.narrow(history_df).count() < 1.15 * batch_df.count()


def test_explode_by_seller_shuffles_order_items_once(spark, base, configure):
    market = make_skewed_market(spark, base, hot=None)
    configure(SMALL_CLUSTER_CONF)
    orders_df = workspace.materialize(market.orders.select("order_id").coalesce(1))
    with watch_stages(spark) as stages:
        assert explode_by_seller(orders_df, market).count() == ROWS
    assert sum(stage.rows_shuffled for stage in stages) < 2.5 * ROWS
    assert sum(stage.rows_written for stage in stages) < ROWS / 4


def test_accumulate_rewrites_only_affected_keys(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(touched, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(touched, "_MAX_WORDS", 1)
    input_dir = str(tmp_path / "inbox")
    destination = Destination(str(tmp_path / "stream"))
    for num_rows in (300, 100):
        make_random_ids_df(spark, num_rows).write.parquet(input_dir, "append")
        stream_df = spark.readStream.schema("key string").parquet(input_dir)
        totals_df = destination.accumulate(
            stream_df,
            lambda df: df.groupBy("key").count(),
            ["key"],
            {"count": "sum"},
            ["count"],
        ).result()
    assert sorted(count for _, count in totals_df.collect()) == [1] * 200 + [2] * 100
    assert spark.read.parquet(f"{destination.path()}/*").count() == 400
