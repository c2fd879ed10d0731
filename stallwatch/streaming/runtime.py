"""Helpers for reading exports as streams and writing streams to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwatch.cluster import filesystem
from stallwatch.cluster.workspace import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from stallwatch.functions import measures
from stallwatch.operators.touched import AffectedKeys
from stallwatch.sources.schemas import STREAM_SCHEMAS, to_ddl
from stallwatch.sources.versioned import VersionedTable

BYTES_PER_BATCH = 2 * 2**30

# Unbounded state would outgrow the heap, so use RocksDB unless the session configures another
# provider. Each batch uploads only its changelog, and joins use one state store per partition.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SETTINGS_LOCK = Lock()


def read_stream(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` using the declared schema of ``table_name``.

    A micro-batch is limited to ``files_per_batch`` files if set, otherwise to ``bytes_per_batch``.
    Each batch scans the static tables once, so raise the limit when processing a backlog.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    return (
        spark.readStream.schema(to_ddl(STREAM_SCHEMAS[table_name]))
        .options(**rate_limit_options)
        .parquet(source_dir)
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Destination:
    """The output location, checkpoint location and trigger of a streaming query.

    A query restarted with the same folder resumes from its checkpoint.

    Attributes:
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the query processes all
            available data and then stops.
        partitions: Number of state store partitions, fixed when the query first starts. Every
            partition is committed in every batch, so use about one per core. Defaults to the
            session's number of shuffle partitions.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None

    def path(self, name: str = "table") -> str:
        """Return the path of the named table under this destination."""
        return filesystem.join(self.folder, name)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this destination's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.path("checkpoint")).trigger(
            **trigger
        )
        with _stream_settings(spark, self.partitions):
            return writer.start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Call ``handler`` with the new or updated rows of each micro-batch, including replays.

        The batch is materialized first, so the query's state is updated exactly once whether
        ``handler`` reads the rows several times or, on a replay, not at all.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                batch_df.write.parquet(
                    path := new_scratch_path(spark, "batch"),
                    compression=HIGH_COMPRESSION_CODEC,
                )
                handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

        return self.start(
            spark, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def accumulate(
        self,
        stream_df: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        merge_functions: Mapping[str, str],
        output_exprs: Sequence[str],
    ) -> LiveTable:
        """Maintain running aggregates by ``keys``, upserting only the keys in each micro-batch.

        Args:
            aggregate_batch: Aggregates a batch to the keys and the columns in ``merge_functions``.
            merge_functions: Maps each column to the SQL aggregate that merges its partial values.
            output_exprs: SQL expressions selected after the keys when the table is read.
        """
        table = VersionedTable(stream_df.sparkSession, self.path(), keys)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in (committed_versions := table.versions()):
                return
            totals = aggregate_batch(batch_df)
            if committed_versions:
                batch_totals = materialize(totals, HIGH_COMPRESSION_CODEC)
                merge_exprs = {
                    name: f"{func}({name})" for name, func in merge_functions.items()
                }
                existing_totals = table.read(
                    keep=AffectedKeys(batch_totals, keys).narrow
                )
                totals = (
                    batch_totals.selectExpr("*", "true AS _is_fresh")
                    .unionByName(existing_totals.selectExpr("*", "false AS _is_fresh"))
                    .groupBy(*keys)
                    .agg(*measures(**merge_exprs, _is_fresh="bool_or(_is_fresh)"))
                    .filter("_is_fresh")
                    .to(batch_totals.schema)
                )
            table.upsert(totals, batch_id)

        query = self.for_each_batch(stream_df, merge_batch)
        return LiveTable(query, lambda: table.read().selectExpr(*keys, *output_exprs))


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set streaming config on the session, so that a query copies it at startup."""
    with _SETTINGS_LOCK:
        settings = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_STATE_SETTINGS)
        )
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
