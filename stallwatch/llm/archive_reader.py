"""Read WARC records from ZIP archives without extracting them.

Each archive's central directory and indexes are first parsed into a table of byte ranges, which can
be filtered, for example by URL. The ranges are then partitioned across tasks and read in place, so
a large archive is read in parallel and fetching a few records takes only a few small reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from stallwatch.cluster.sizing import get_shuffle_partitions
from stallwatch.cluster.workspace import materialize
from stallwatch.llm.batches import slice_by_budget
from stallwatch.llm.stores import resolve_filesystem
from stallwatch.llm.warc_records import decode_record, parse_index
from stallwatch.llm.zip_directory import (
    STORED,
    read_data_offset,
    read_central_directory,
    stream_member,
)
from stallwatch.operators.joins import skew_aware_lookup_join

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_record_id": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RANGES_PER_BATCH = 10_000
# Maximum record bytes per read, and the largest gap between records coalesced into one read.
_READ_CHUNK_BYTES = 2 * 2**20
_MAX_GAP_BYTES = 4096


def read_index(archives_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``archive``, byte ``offset``, ``length`` and ``url``.

    ``archives_df`` holds archive URIs in ``archive``; nulls and duplicates are dropped. An archive
    that is corrupt, has no CDXJ index or applies ZIP compression to its WARC files raises
    ``ValueError`` in its task, so records are never silently lost. The result is materialized.
    """

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            row
            for batch in batches
            for uri in batch[0].to_pylist()
            for row in _iter_record_ranges(uri)
        )
        while rows := list(islice(ranges, _RANGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)

    uris_df = archives_df.select("archive").dropna()
    partitioned_df = uris_df.repartition(
        get_shuffle_partitions(archives_df.sparkSession), "archive"
    ).distinct()
    return materialize(
        partitioned_df.mapInArrow(list_ranges, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_records(index_df: DataFrame, task_bytes: int = 32 * 2**20) -> DataFrame:
    """Read the records in ``index_df``, with about ``task_bytes`` of adjacent ranges per task.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``date`` and ``payload``. Revisit
    records have an empty payload and also set ``original_record_id``. Missing headers are null.
    """
    spark = index_df.sparkSession
    [[total_bytes]] = index_df.agg(coalesce(F.sum("length"), lit(0))).collect()
    min_partitions = min(spark.sparkContext.defaultParallelism, total_bytes // 2**20)
    ranges_df = (
        index_df.select("archive", "offset", "length")
        .repartitionByRange(
            max(1, min_partitions, total_bytes // task_bytes), "archive", "offset"
        )
        .sortWithinPartitions("archive", "offset")
    )
    return ranges_df.mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, whose page ID is added as ``refers_to``.

    These columns are null if the original is not in ``records_df``. An original may have any number
    of revisits. The input is materialized first, so derive what you need from payloads beforehand.
    """
    materialized_df = materialize(records_df.drop("refers_to"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = materialized_df.where(is_revisit).drop(*columns)
    non_revisits_df = materialized_df.where(~is_revisit)
    originals_df = non_revisits_df.select(
        col("record_id").alias("original_record_id"),
        col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["original_record_id"])
    resolved_df = skew_aware_lookup_join(
        revisits_df, originals_df, "original_record_id", "left"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    """Open an archive for range reads, adding its URI to any parsing or decompression error."""
    fs, path = resolve_filesystem(archive)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{archive}: {error}") from error


def _iter_record_ranges(archive: str) -> Iterator[dict]:
    with _open_archive(archive) as file:
        members = read_central_directory(file)
        warcs = [member for member in members if member.name.endswith(_WARC_SUFFIXES)]
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if any(warc.method != STORED for warc in warcs):
            raise ValueError(
                "A WARC file is compressed by the ZIP, so it cannot be read in place."
            )
        if warcs and not indexes:
            raise ValueError("The package has no index.")

        warc_ranges = {
            w.name.rpartition("/")[2]: (read_data_offset(file, w), w.size)
            for w in warcs
        }
        for index in indexes:
            for entry in parse_index(
                stream_member(file, index), index.name.endswith(".gz")
            ):
                warc_start, warc_size = warc_ranges.get(
                    entry["filename"].rpartition("/")[2], (0, 0)
                )
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset < offset + length <= warc_size:
                    raise ValueError(f"The index points outside {entry['filename']}.")
                byte_range = {"offset": warc_start + offset, "length": length}
                yield {"archive": archive, **byte_range, "url": entry.get("url")}


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        archives = batch["archive"].dictionary_encode()
        boundaries = np.flatnonzero(
            np.diff(archives.indices.to_numpy(), prepend=-1, append=-1)
        )
        for start, stop in pairwise(boundaries.tolist()):
            offsets, lengths = (
                batch[name][start:stop].to_numpy() for name in ("offset", "length")
            )
            with _open_archive(archives[start].as_py()) as file:
                for chunk in slice_by_budget(lengths, _READ_CHUNK_BYTES):
                    records = _read_ranges(
                        file, offsets[chunk], offsets[chunk] + lengths[chunk]
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_record_to_row, records)), _RECORD_SCHEMA
                    )


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each sorted range, coalescing nearby ranges into a single read."""
    split_indices = np.flatnonzero(starts[1:] - ends[:-1] > _MAX_GAP_BYTES) + 1
    for range_group in np.split(np.column_stack([starts, ends]), split_indices):
        base_offset = int(range_group.min())
        data = file.read_at(int(range_group.max()) - base_offset, base_offset)
        yield from (
            data[start:end] for start, end in (range_group - base_offset).tolist()
        )


def _record_to_row(record: bytes) -> dict:
    headers, payload = decode_record(record)
    page_id = headers.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "original_record_id": headers.get("warc-refers-to"),
        "date": headers.get("warc-date"),
        "payload": payload,
    }
