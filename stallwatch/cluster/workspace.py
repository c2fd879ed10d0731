"""Manage intermediate tables in the cluster's shared checkpoint directory.

A table that is read several times is materialized once as Parquet instead of being cached. It then
survives executor loss, every read sees identical values and benefits from column pruning, and
Spark has accurate size statistics when it chooses a join strategy.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch.cluster import filesystem
from stallwatch.cluster.sizing import is_local_mode
from stallwatch.functions import measures

LOCAL_SCRATCH_ENV_VAR = "STALLWATCH_LOCAL_SCRATCH"
# For tables that are mostly IDs. Snappy only compresses repeated sequences, not random strings.
HIGH_COMPRESSION_CODEC = "zstd"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then uses the folder that its launcher
    names in ``STALLWATCH_LOCAL_SCRATCH``, or else its warehouse. The session is never changed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


@cache
def _create_application_dir(spark: SparkSession, parent: str) -> str:
    """Create a per-application directory under ``parent`` that is deleted on exit."""
    app_dir = filesystem.join(parent, f"stallwatch-{uuid.uuid4().hex}")
    fs, hadoop_path = filesystem.resolve(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return app_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the scope or application exits."""
    parent = _current_scope.get() or _create_application_dir(
        spark, get_checkpoint_dir(spark)
    )
    return filesystem.join(parent, f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or a scratch path if none is given."""
    return (
        filesystem.join(output_dir, name)
        if output_dir
        else new_scratch_path(spark, name)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block when it exits."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = filesystem.resolve(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to truncate its lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate the SQL ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *measures(**aggregates)))
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist it when the ``with`` block exits.

    Unlike ``materialize``, caching preserves partitioning and sort order, which avoids a shuffle
    downstream. Lost partitions are recomputed, so ``rows`` should derive from materialized tables.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from Python rows, such as model parameters.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
