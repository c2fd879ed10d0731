"""Test versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.cluster.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_local_dataframe,
)
from stallwatch.sources.versioned import VersionedTable


def make_key_value_df(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value int")


def get_table_path(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_upsert_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    assert table.upsert(make_key_value_df(spark, a=1, b=1), 0)
    assert table.upsert(make_key_value_df(spark, b=None, c=2), 1)
    assert not table.upsert(make_key_value_df(spark, a=9), 1)

    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert dict(reopened.read().collect()) == {"a": 1, "b": None, "c": 2}
    assert dict(reopened.read(as_of=0).collect()) == {"a": 1, "b": 1}
    reopened.replace(make_key_value_df(spark, z=3), 5)
    assert dict(reopened.read().collect()) == {"z": 3}
    with pytest.raises(ValueError, match="older"):
        reopened.upsert(make_key_value_df(spark, a=4), 4)


def test_uncommitted_version_is_ignored_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.upsert(make_key_value_df(spark, a=1), 0)
    table.upsert(make_key_value_df(spark, torn=0), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.read().collect() == [("a", 1)]
    assert table.upsert(make_key_value_df(spark, a=1), 1)
    assert table.read().collect() == [("a", 1), ("a", 1)]


def test_compaction_limits_number_of_parts_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], max_parts=3)
    for version in range(5):
        table.upsert(
            make_key_value_df(spark, last=version, **{f"k{version}": version}), version
        )
        assert table.written_in(version).count() == 2
        assert len({Path(file).parent for file in table.read().inputFiles()}) < 3
    assert dict(table.read().collect()) == {"last": 4, **{f"k{i}": i for i in range(5)}}


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_small_changes_are_compacted_without_rewriting_a_large_table(
    spark, tmp_path, keys
):
    table = VersionedTable(spark, str(tmp_path), keys, max_parts=3, sort_by=["key"])
    table.replace(
        spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value"), 0
    )
    for version in range(1, 5):
        table.upsert(make_key_value_df(spark, same=version), version)
        assert len({Path(file).parent for file in table.read().inputFiles()}) < 3
    assert len(list(tmp_path.glob("*-whole-*"))) == 1
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (
        (5001, 4) if keys else (5004, 10)
    )
    assert table.read(as_of=1).count() == 5001


def test_writer_deletes_only_its_own_old_snapshots(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(make_key_value_df(spark, a=0), 0)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(1, 5):
        table.replace(make_key_value_df(spark, a=version), version)
        table.retire_copies(keep=2)
    assert table.versions() == [0, 3, 4]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_path = get_table_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        [scoped_path] = run_concurrently(
            spark, [lambda: get_table_path(materialize(spark.range(3)))]
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_path.exists()
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
