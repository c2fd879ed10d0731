"""SparkSession setup for the CLI and for callers that do not supply their own session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The hottest keys are salted. Adaptive query execution handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A scoring run compiles several hundred classes; the default cache of 100 would thrash.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "stallwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    conf = SparkConf().setAppName(app_name).setAll(list(merged.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def local_settings(cores: int, memory_gb: int) -> dict[str, str]:
    """Return local-mode settings for ``build_session``, with the JVM tuned for throughput."""
    jvm_options = (
        "-XX:+IgnoreUnrecognizedVMOptions",
        "-XX:+UseParallelGC",
        "-XX:+UseTransparentHugePages",
        f"-Xms{memory_gb * 512}m",
        # Reserve space for generated classes so that loading them does not trigger a full GC.
        "-XX:MetaspaceSize=512m",
        "-XX:ReservedCodeCacheSize=512m",
    )
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": f"{memory_gb}g",
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
    }
