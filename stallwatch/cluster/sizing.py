"""Resource and data size estimates from the session configuration and Spark plan statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_memory_mb(spark: SparkSession) -> int:
    """Return the heap memory available to each running task, in MiB."""
    if is_local_mode(spark):
        heap_mb = spark._jvm.Runtime.getRuntime().maxMemory() // 2**20
        return heap_mb // spark.sparkContext.defaultParallelism
    return spark._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "4")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
