"""Path helpers backed by the Hadoop ``FileSystem`` API, so they work on any storage Spark uses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``, which may be a local path or any URI Spark can read."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing all missing ``paths``, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern, sorted by name."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
