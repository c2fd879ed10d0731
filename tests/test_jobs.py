"""End-to-end job tests, from CSV exports to published output files."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from stallwatch import __main__ as command_line
from stallwatch.definitions import build_definition_sql
from stallwatch.jobs import queries
from stallwatch.jobs.dashboard_feed import build_feed, compute_feed_control_totals
from stallwatch.jobs.exploratory_run import INPUT_TABLES, run_exploration
from stallwatch.jobs.exports import SNAPSHOT_SCHEMA
from stallwatch.jobs.outputs import (
    OUTPUTS,
    OutputFolders,
    compute_output_control_totals,
)
from stallwatch.jobs.scoring_run import RunSettings, run_scoring
from stallwatch.jobs.trials import assign_trial_arms
from stallwatch.operators.forest import ForestSettings
from stallwatch.reports.dashboard import list_interventions
from stallwatch.sources.marketplace import Marketplace
from tests import marketplaces
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

# A small forest is enough to check files and totals. The default forest is tested separately.
SETTINGS = RunSettings(forest=ForestSettings(trees=10))


def score(spark, exports, base_dir, settings=SETTINGS):
    folders = OutputFolders(str(base_dir / "outputs"), str(base_dir / "dashboard"))
    report = run_scoring(
        spark, exports, folders.output_dir, folders.dashboard_dir, settings=settings
    )
    return folders, report


def read_json_records(directory):
    files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line)
        for path in files
        for line in path.read_text("utf-8").splitlines()
    ]


def read_csv_table(directory):
    return pd.concat(map(pd.read_csv, sorted(Path(directory).glob("part-*"))))


@pytest.fixture(scope="module")
def exports(data_dir, tmp_path_factory):
    tables = marketplaces.read(Path(data_dir))
    return marketplaces.write_as_csv(tables, tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def published(spark, exports, tmp_path_factory):
    """Run the scoring job in a directory containing partial output from an interrupted run."""
    base_dir = tmp_path_factory.mktemp("run")
    partial_dir = base_dir / "outputs" / "seller_month_scores"
    (partial_dir / "_temporary").mkdir(parents=True)
    (partial_dir / "part-00000.csv").write_text("seller_id\nleft over\n")
    return score(spark, exports, base_dir)


def test_outputs_have_declared_columns_and_sort_order(published):
    folders, report = published
    assert list(report.outputs) == list(OUTPUTS)
    for name, output in OUTPUTS.items():
        table = read_csv_table(folders.path(name))
        assert list(table.columns) == list(output.columns)
        assert table.set_index(list(output.order_by)).index.is_monotonic_increasing


def test_published_scores_match_sql_definition(spark, data_dir, published):
    [scores] = published[0].read(spark, ["seller_month_scores"])
    assert_matches_sql(scores, data_dir, build_definition_sql("seller_month_scores"))


def test_output_control_totals_reconcile(spark, data_dir, published):
    folders, report = published
    headlines = run_sql(data_dir, build_definition_sql("marketplace_headlines"))
    [(months, sellers, gmv)] = headlines.select(
        "seller_months", "sellers", "total_gmv"
    ).fetchall()
    assert (report.seller_months, report.sellers) == (months, sellers)
    assert {
        row.output: row[1:4]
        for row in compute_output_control_totals(spark, folders).collect()
    } == {
        "seller_month_metrics": (months, sellers, gmv),
        "seller_month_scores": (months, sellers, gmv),
        "seller_segments": (sellers, sellers, gmv),
        "driver_importance": (10, None, None),
        "driver_regressions": (13, None, None),
        "dashboard_dataset": (months, sellers, gmv),
        "intervention_list": (sellers, sellers, gmv),
    }


def test_model_failure_publishes_nothing(spark, exports, tmp_path):
    with pytest.raises(ValueError, match="at least one tree"):
        score(
            spark, exports, tmp_path, replace(SETTINGS, forest=ForestSettings(trees=0))
        )
    assert not list(tmp_path.iterdir())


def test_feed_builds_from_published_outputs_only(spark, data_dir, published, tmp_path):
    folders, report = published
    build_feed(spark, folders.output_dir, folders.dashboard_dir, str(tmp_path))

    trend = run_sql(data_dir, build_definition_sql("monthly_health_trend")).fetchall()
    assert_same_rows(
        [record.values() for record in read_json_records(tmp_path / "monthly")], trend
    )
    totals = {
        row.record_set: row[1:]
        for row in compute_feed_control_totals(spark, str(tmp_path)).collect()
    }
    gmv = pytest.approx(sum(month[3] for month in trend))
    assert totals.pop("monthly_segment")[1:] == (4, report.seller_months)
    assert totals.pop("regressions")[:2] == (4, 5)
    assert totals == {
        "month_order": (len(trend), 1, len(trend)),
        "monthly": (len(trend), 9, gmv),
        "latest": (report.sellers, 17, gmv),
        "interventions": (report.sellers, 11, gmv),
        "importance": (8, 3, 8),
    }


def test_feed_error_identifies_missing_output(spark, published, tmp_path):
    with pytest.raises(FileNotFoundError, match="dashboard_dataset"):
        build_feed(spark, published[0].output_dir, str(tmp_path), str(tmp_path))


def test_feed_rejects_partially_written_output(spark, published, tmp_path):
    partial_dir = tmp_path / "dashboard"
    shutil.copytree(
        published[0].dashboard_dir,
        partial_dir,
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    with pytest.raises(FileNotFoundError, match="not completed.*dashboard_dataset"):
        build_feed(
            spark, published[0].output_dir, str(partial_dir), str(tmp_path / "feed")
        )


def test_marketplace_without_orders_produces_empty_outputs(spark, empty_dir, tmp_path):
    exports = marketplaces.write_as_csv(marketplaces.read(Path(empty_dir)), tmp_path)
    folders, report = score(spark, exports, tmp_path)
    build_feed(spark, folders.output_dir, folders.dashboard_dir, str(tmp_path / "feed"))
    assert (report.seller_months, report.sellers) == (0, 0)
    totals = compute_feed_control_totals(spark, str(tmp_path / "feed")).collect()
    assert {row[1:] for row in totals if row.record_set != "importance"} == {(0, 0, 0)}


def test_exploration_produces_scores_and_reports(
    spark, data_dir, exports, market, tmp_path
):
    exploration = run_exploration(spark, exports, str(tmp_path))
    assert_matches_sql(
        exploration.scores, data_dir, build_definition_sql("exploratory_scores")
    )
    tables = {name: read_csv_table(path) for name, path in exploration.reports.items()}
    assert sorted(tables.pop("input_sizes").to_numpy().tolist()) == sorted(
        [name, market.table(name).count(), len(market.table(name).columns)]
        for name in INPUT_TABLES
    )
    assert {name: len(table) for name, table in tables.items()} == {
        "item_profile": 5,
        "seller_month_profile": 7,
        "extremes": 10,
        "correlations": 25,
        "scores": exploration.scores.count(),
    }


def test_snapshot_json_export_matches_snapshot(spark, data_dir, tmp_path):
    exported_rows = queries.export_snapshot_json(
        spark, data_dir, str(tmp_path)
    ).collect()
    snapshot = run_sql(data_dir, build_definition_sql("latest_seller_snapshot")).select(
        *SNAPSHOT_SCHEMA
    )
    assert_same_rows([row[:-2] for row in exported_rows], snapshot.fetchall())
    for row in exported_rows:
        assert json.loads(row.record) == {name: row[name] for name in SNAPSHOT_SCHEMA}
        assert row.null_fields == row.count(None)
    assert len(read_json_records(tmp_path / "seller_snapshot")) == len(exported_rows)


def test_intervention_list_round_trip(spark, model_dir, segments, tmp_path):
    exported_df = queries.intervention_list(spark, model_dir, str(tmp_path))
    assert_same_rows(exported_df.collect(), list_interventions(segments).collect())
    assert len(read_csv_table(tmp_path / "intervention_list")) == segments.count()


def test_cli_forwards_directories_and_file_names(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    dir_args = ["--data-dir", str(tmp_path), "--report-dir", str(tmp_path)]
    with pytest.raises(FileNotFoundError, match=r"order_items\.csv.*shops\.csv"):
        command_line.main(["explore", *dir_args, "--file", "sellers", "shops.csv"])


@pytest.mark.parametrize("job", ["score", "explore"])
def test_cli_forwards_single_line_tables(spark, monkeypatch, job):
    def fake_from_csv(*_, single_line, **__):
        raise LookupError(single_line)

    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    monkeypatch.setattr(Marketplace, "from_csv", fake_from_csv)
    dir_args = [
        f"--{option.replace('_', '-')}=unused" for option in command_line.JOBS[job][1]
    ]
    with pytest.raises(LookupError, match="'order_items', 'sellers'"):
        command_line.main([job, *dir_args, "--single-line", "order_items", "sellers"])


def test_stored_trial_pairs_match_sql_definition(spark, model_dir, tmp_path):
    queries.intervention_trial_assignment(spark, model_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "trial_assignment"))
    assert_matches_sql(
        stored_df.drop("arm"), model_dir, build_definition_sql("trial_pairs")
    )


def test_trial_arms_are_balanced_and_depend_only_on_seed(spark, tmp_path):
    sellers_df = spark.range(2001).selectExpr(
        "string(id) AS seller_id",
        "DATE '2020-01-01' AS order_month",
        "'High' AS intervention_priority",
        "'Call' AS recommended_action",
        "10D AS health_score",
        "-double(id) AS lifetime_gmv",
    )

    def get_treated_ids(df, seed, dir_name):
        treated_df = assign_trial_arms(df, str(tmp_path / dir_name), seed).where(
            "arm = 'treatment'"
        )
        return {int(row.seller_id) for row in treated_df.collect()} - {2000}

    treated_ids = get_treated_ids(sellers_df, 42, "first")
    assert sorted(seller_id // 2 for seller_id in treated_ids) == list(range(1000))
    assert sum(seller_id % 2 for seller_id in treated_ids) == pytest.approx(500, abs=50)
    assert (
        get_treated_ids(sellers_df.repartition(3), 42, "again")
        == treated_ids
        != get_treated_ids(sellers_df, 43, "other")
    )
