"""Test data skew handling, shuffle volume and query plans, mostly with auto-broadcast disabled."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.definitions import build_definition_sql
from stallwatch.exploration.items import build_item_rows, summarize_item_months
from stallwatch.exploration.profiles import profile_items
from stallwatch.exploration.queries import (
    item_numeric_profile,
    item_review_rows,
    repeat_buyer_items,
)
from stallwatch.jobs.panel_loads import IncrementalPanel
from stallwatch.operators import touched
from stallwatch.operators.joins import find_hot_keys, salted_join
from stallwatch.plans.facts import (
    build_facts,
    build_sales,
    categorize_lines,
    with_purchase_sequence,
)
from stallwatch.plans.orders import with_buyers
from stallwatch.plans.panel import build_panel
from stallwatch.plans.queries import order_seller_facts, seller_momentum
from stallwatch.plans.scores import score_panel
from stallwatch.quality.queries import dropped_order_lines
from stallwatch.reports.cohorts import build_intervention_queues
from stallwatch.reports.queries import product_quality_audit
from stallwatch.streaming.buyers import track_repeat_orders
from stallwatch.streaming.interventions import refresh_interventions
from stallwatch.streaming.monthly import (
    track_fulfillment,
    track_sales,
    track_satisfaction,
)
from stallwatch.streaming.runtime import Destination, read_stream
from tests import marketplaces
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stages import watch_stages

ROWS = 60_000

# Simulate a cluster at small scale: no automatic broadcast joins, and no AQE to rebalance skew.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1m",
}


def make_skewed_market(spark, market, hot):
    """Build a marketplace where a third of the rows share one value of the foreign key ``hot``."""

    def foreign_key_expr(column):
        id_expr = "if(id % 3 = 0, 0, id)" if column == hot else "id"
        return f"md5(string({id_expr})) AS {column}"

    def make_table(*columns):
        return materialize(spark.range(0, ROWS, numPartitions=24).selectExpr(*columns))

    timestamp_expr = "string(TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, id))"
    return market.with_tables(
        market_orders=make_table(
            "md5(string(id)) AS order_id",
            foreign_key_expr("customer_id"),
            "'delivered' AS order_status",
            *(f"{timestamp_expr} AS {name}" for name in market.orders.columns[3:]),
        ),
        order_items=make_table(
            *map(foreign_key_expr, ("order_id", "product_id", "seller_id")),
            "id AS order_item_id",
            "CAST(1 AS DECIMAL(18, 2)) AS price",
            "price AS freight_value",
        ),
        order_reviews=make_table(
            "string(id) AS review_id",
            foreign_key_expr("order_id"),
            "5D AS review_score",
        ),
    )


def get_final_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def with_plain_lines(market):
    """Build item rows with items deduplicated by order, so that only the reviews are skewed."""
    deduplicated_items = market.items.dropDuplicates(["order_id"])
    return build_item_rows(market.with_tables(order_items=deduplicated_items))


@pytest.mark.parametrize(
    ("hot", "build"),
    [
        ("product_id", categorize_lines),
        ("customer_id", lambda market: with_buyers(market.orders, market)),
        ("order_id", build_sales),
        ("order_id", with_plain_lines),
    ],
)
def test_hot_key_is_split_across_tasks(spark, market, configure, hot, build):
    skewed = make_skewed_market(spark, market, hot)
    configure(SMALL_CLUSTER_CONF)
    assert largest_task_share(build(skewed)) < 0.2


@pytest.mark.parametrize("query", [item_review_rows, repeat_buyer_items])
@pytest.mark.parametrize(("lines", "reviews"), [(600, 600), (3, 5000)])
def test_hot_order_with_duplicate_rows_in_one_file_is_split_across_tasks(
    spark, configure, tmp_path, query, lines, reviews
):
    tables = marketplaces.make_worked_example_tables()
    tables["order_items"] += [marketplaces.make_order_item("o2", "A", "p1", 1)] * lines
    tables["order_reviews"] += [marketplaces.make_review("o2", 5)] * reviews
    configure(SMALL_CLUSTER_CONF)
    assert largest_task_share(query(spark, marketplaces.write(tables, tmp_path))) < 0.2


def test_facts_scan_tables_once_and_write_nothing_without_hot_pair(
    spark, market, configure
):
    skewed = make_skewed_market(spark, market, "product_id")
    configure(SMALL_CLUSTER_CONF)
    with watch_stages(spark) as stages:
        build_facts(skewed)
    assert sum(stage.rows_written for stage in stages) == 0
    assert (
        sum(stage.rows_read for stage in stages) <= 2 * ROWS + market.products.count()
    )


@pytest.mark.parametrize(
    ("start", "source"),
    [
        (track_sales, "order_items"),
        (track_satisfaction, "order_reviews"),
        (track_fulfillment, "market_orders"),
        (track_repeat_orders, "market_orders"),
        (refresh_interventions, "order_items"),
    ],
)
def test_small_micro_batch_does_not_shuffle_history(
    spark, market, configure, tmp_path, start, source
):
    history = make_skewed_market(spark, market, hot=None)
    history.table(source).limit(20).write.parquet(str(tmp_path / "inbox"))
    configure(SMALL_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "2"})
    with watch_stages(spark) as stages:
        stream = read_stream(spark, source, str(tmp_path / "inbox"))
        start(stream, history, Destination(str(tmp_path / "stream"))).result()
    assert 0 < sum(stage.rows_shuffled for stage in stages) < ROWS / 20


def test_small_incremental_load_does_not_shuffle_history(
    spark, market, configure, tmp_path
):
    history = make_skewed_market(spark, market, hot=None)
    panel = IncrementalPanel(spark, str(tmp_path))
    panel.apply(history, 1)
    sizes = {"market_orders": 0, "order_items": 20, "order_reviews": 20}
    load = {
        name: materialize(history.table(name).limit(size))
        for name, size in sizes.items()
    }
    configure(SMALL_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "2"})
    with watch_stages(spark) as stages:
        panel.apply(history.with_tables(**load), 2)
    assert 0 < sum(stage.rows_shuffled for stage in stages) < ROWS / 20


@pytest.mark.parametrize(
    ("hot", "start", "source"),
    [
        ("order_id", track_sales, "order_items"),
        ("customer_id", track_repeat_orders, "market_orders"),
    ],
)
def test_hot_key_in_micro_batch_is_split_across_tasks(
    spark, market, configure, tmp_path, hot, start, source
):
    skewed = make_skewed_market(spark, market, hot)
    skewed.table(source).coalesce(1).write.parquet(str(tmp_path / "inbox"))
    configure(SMALL_CLUSTER_CONF)
    with watch_stages(spark) as stages:
        stream = read_stream(spark, source, str(tmp_path / "inbox"))
        start(stream, skewed, Destination(str(tmp_path / "stream"))).result()
    assert 0 < max(stage.most_rows_fetched for stage in stages) < 0.2 * ROWS


@pytest.mark.parametrize(("pushed", "broadcast"), [(1000, 2**20), (0, 2**20), (0, 0)])
def test_affected_key_filter_strategies_return_same_rows(
    spark, monkeypatch, pushed, broadcast
):
    monkeypatch.setattr(touched, "MAX_PUSHED_KEYS", pushed)
    monkeypatch.setattr(touched, "MAX_BROADCAST_BYTES", broadcast)
    rows = [("it's", 1), ("it's", 2), ("a\\b", 1), ("${x}", 1), ("other", 1), (None, 1)]
    history = create_local_dataframe(spark, rows, "key string, month int")
    batch = history.filter("month = 1 AND NOT key <=> 'other'")
    affected_df = touched.AffectedKeys(batch, ["key", "month"]).keep(history)
    assert sorted(affected_df.collect()) == [("${x}", 1), ("a\\b", 1), ("it's", 1)]


def test_purchase_sequence_splits_hot_buyer_with_tied_timestamps(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    sales = spark.range(ROWS).selectExpr(
        "md5(string(id)) AS order_id",
        "'only seller' AS seller_id",
        "string(if(id % 3 = 0, 0, id)) AS customer_unique_id",
        "TIMESTAMP_NTZ '2023-01-01' AS order_purchase_timestamp",
    )
    numbered = with_purchase_sequence(sales)
    assert numbered.filter("is_repeat_order").count() == ROWS // 3 - 1
    assert largest_task_share(numbered.filter("customer_seller_order_number > 0")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = spark.range(0, 90, 1, 5).selectExpr(
        "nullif(least(id % 9, 5), 0) AS k", "id AS a"
    )
    right = spark.range(0, 40, 1, 3).selectExpr(
        "nullif(greatest(id % 8, 3), 4) AS k", "id AS b"
    )
    hot_left = {5: 0.4, 1: 0.1, None: 0.1, 77: 1.0}
    hot_right = {3: 0.5, 5: 0.1} if how == "inner" else {}
    actual = salted_join(
        left, right, ["k"], how, hot_left=hot_left, hot_right=hot_right
    )
    assert_same_rows(actual.collect(), left.join(right, "k", how).collect())


def test_null_can_be_a_hot_key(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS k"
    df = spark.range(9000).selectExpr(key_expr)
    assert set(find_hot_keys(df, "k")) == {"hot", None}
    assert find_hot_keys(df.filter("false"), "k") == {}


@pytest.mark.parametrize(
    "query",
    [order_seller_facts, repeat_buyer_items, item_numeric_profile, dropped_order_lines],
)
def test_salted_plans_match_sql_definitions(spark, data_dir, configure, query):
    configure(SMALL_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "32"})
    assert_matches_sql(
        query(spark, data_dir), data_dir, build_definition_sql(query.__name__)
    )


def test_product_audit_matches_sql_with_auto_broadcast_disabled(
    spark, configure, tmp_path
):
    data_dir = marketplaces.write(marketplaces.make_edge_case_tables(), tmp_path)
    configure(SMALL_CLUSTER_CONF)
    audit = product_quality_audit(spark, data_dir)
    assert not audit.isEmpty()
    assert_matches_sql(audit, data_dir, build_definition_sql("product_quality_audit"))


def test_item_aggregates_avoid_item_review_join_fan_out(spark, market):
    skewed = make_skewed_market(spark, market, "order_id")
    hot_row_count = ROWS // 3
    expected_count = hot_row_count * hot_row_count + ROWS - hot_row_count
    assert (
        summarize_item_months(skewed).selectExpr("sum(gmv)").first()[0]
        == expected_count
    )
    assert {row.value_count for row in profile_items(skewed).collect()} == {
        expected_count
    }


@pytest.mark.parametrize(
    "build", [build_facts, build_panel, lambda m: score_panel(build_panel(m))]
)
def test_core_plans_avoid_unscalable_operators_and_python_udfs(market, capsys, build):
    plan = get_final_plan(build(market), capsys)
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|collect_|percentile", plan
    )


def test_queue_limit_is_applied_before_shuffle(segments, capsys):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(build_intervention_queues(segments), capsys),
    )


def test_unused_tables_and_columns_are_not_read(spark, data_dir, capsys):
    plan = get_final_plan(seller_momentum(spark, data_dir), capsys)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted(re.sub(r"#\d+L?", "", columns) for columns in scans) == [
        "order_id,order_purchase_timestamp",
        "order_id,seller_id,price",
    ]
