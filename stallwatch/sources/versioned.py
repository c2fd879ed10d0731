"""A versioned Parquet table with exactly-once writes for batch loads and micro-batches.

Each write creates a plain Parquet directory named after its version, and is committed only when
Spark adds the ``_SUCCESS`` marker. An interrupted write therefore leaves the table unchanged, and
writing the same version again is a no-op. Files are immutable, so writes do not affect readers.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from stallwatch.cluster import filesystem
from stallwatch.cluster.sizing import estimate_size_bytes
from stallwatch.cluster.workspace import HIGH_COMPRESSION_CODEC
from stallwatch.operators.ordering import top_k
from stallwatch.operators.stacking import union_all
from stallwatch.sources.files import MARK_SUCCESS_CONFIG_KEY

# Segment kinds, in sort order: one version's delta, merged deltas since the last snapshot, snapshot.
_CHANGES = "changes"
_MERGED = "merged"
_WHOLE = "whole"
# Compaction writes a new snapshot once the deltas reach this fraction of the last snapshot's size.
_COMPACTION_RATIO = 0.25


class _DataSegment(NamedTuple):
    version: int
    kind: str
    path: str


class VersionedTable:
    """A merge-on-read table at ``path`` that keeps the latest row for each value of ``keys``.

    Without keys, upserts only append. Write cost is proportional to the size of the delta. To keep
    reads cheap, segments are compacted once there are ``max_parts`` of them, and sorted by
    ``sort_by`` (default: the keys). Requires a single writer and increasing version numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_parts: int = 16,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._max_parts = max_parts
        self._sort_by = list(sort_by or keys)
        self._schema: StructType | None = None
        self._own_copies: list[str] = []

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted({segment.version for segment in self._parts()})

    def read(
        self,
        as_of: float = math.inf,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of version ``as_of``, or the latest version by default.

        ``keep`` filters rows by key. It is applied before the segments are merged, so only the
        matching rows are shuffled.
        """
        segments = self._live_parts(as_of)
        if not segments:
            raise FileNotFoundError(f"Nothing is stored in {self._path} yet.")
        return self._merge(segments, keep)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by ``version``."""
        return self._scan(
            next(segment for segment in self._parts() if segment.version == version)
        )

    def upsert(self, updates_df: DataFrame, version: int) -> bool:
        """Upsert ``updates_df`` (at most one row per key). Return False if the version exists."""
        if not self._is_new(version):
            return False
        self._write(updates_df, version, _CHANGES)
        if len(segments := self._live_parts()) >= max(2, self._max_parts):
            self._compact(segments, version)
        return True

    def replace(self, df: DataFrame, version: int) -> bool:
        """Overwrite the table with ``df``. Return False if the version exists."""
        if not self._is_new(version):
            return False
        self._own_copies.append(self._write(df, version, _WHOLE))
        return True

    def retire_copies(self, keep: int) -> None:
        """Delete the snapshots written by this instance's ``replace``, except the last ``keep``."""
        while len(self._own_copies) > max(1, keep):
            fs, snapshot_path = filesystem.resolve(self._spark, self._own_copies.pop(0))
            fs.delete(snapshot_path, True)

    def _merge(
        self,
        segments: Sequence[_DataSegment],
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not self._keys or len(segments) == 1:
            return keep(self._scan(*segments))
        df = union_all(
            self._scan(s).withColumn("_version", lit(s.version)) for s in segments
        )
        return top_k(keep(df), "_age", self._keys, ["_version DESC"], 1).drop(
            "_version", "_age"
        )

    def _compact(self, segments: Sequence[_DataSegment], version: int) -> None:
        """Compact ``segments``, merging only the deltas if they are small relative to the snapshot."""
        base, *deltas = segments
        threshold_bytes = _COMPACTION_RATIO * estimate_size_bytes(self._scan(base))
        is_minor = (
            base.kind == _WHOLE
            and estimate_size_bytes(self._scan(*deltas)) < threshold_bytes
        )
        df = self._merge(deltas if is_minor else segments)
        if self._sort_by:
            # The row hash spreads a hot key across several range partitions.
            df = df.orderBy(*self._sort_by, xxhash64(*df.columns))
        self._write(df, version, _MERGED if is_minor else _WHOLE)

    def _is_new(self, version: int) -> bool:
        versions = self.versions()
        if version in versions:
            return False
        if version < max(versions, default=0):
            raise ValueError(
                f"Version {version} is older than what {self._path} already holds."
            )
        return True

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        segment_dir = filesystem.join(
            self._path, f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        )
        df.write.option(MARK_SUCCESS_CONFIG_KEY, True).parquet(
            segment_dir, compression=HIGH_COMPRESSION_CODEC
        )
        self._schema = df.schema
        return segment_dir

    def _parts(self) -> list[_DataSegment]:
        """List committed segments in order. A version's compacted segment follows its delta."""
        segments = {}
        marker_pattern = filesystem.join(self._path, "*-*-*", "_SUCCESS")
        for marker in filesystem.glob(self._spark, marker_pattern):
            segment_dir = marker.rpartition("/")[0]
            version, kind, _ = segment_dir.rpartition("/")[2].split("-")
            segments.setdefault(
                (version, kind), _DataSegment(int(version), kind, segment_dir)
            )
        return list(segments.values())

    def _live_parts(self, as_of: float = math.inf) -> list[_DataSegment]:
        """Return the latest snapshot, the latest merged delta after it, and any newer deltas."""
        active: list[_DataSegment] = []
        for segment in self._parts():
            if segment.version > as_of:
                break
            if segment.kind != _CHANGES:
                active = [
                    base
                    for base in active
                    if segment.kind == _MERGED and base.kind == _WHOLE
                ]
            active.append(segment)
        return active

    def _scan(self, *segments: _DataSegment) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(segment.path for segment in segments))
        self._schema = df.schema
        return df
