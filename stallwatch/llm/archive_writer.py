"""Write web pages as WARC records in ZIP archives, following the layout of the public WACZ format.

Each archive contains one WARC file, stored without ZIP compression to allow random access to its
records, a sorted CDXJ index of those records, and a ``datapackage.json`` that lists both files.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit

from stallwatch.cluster import filesystem
from stallwatch.cluster.workspace import materialize_with_metrics
from stallwatch.functions import fields, measures
from stallwatch.llm.stores import resolve_filesystem
from stallwatch.llm.tables import named, repartition_if_small, sanitize_utf8
from stallwatch.llm.warc_records import encode_record, format_index_line, escape_uri
from stallwatch.operators.joins import skew_aware_lookup_join

MANIFEST_NAME = "manifest"

_WARC_NAME = "data.warc.gz"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Broadcast the lookup of duplicate payloads' originals up to this size to avoid shuffling pages.
_MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Attributes:
        min_revisit_bytes: Payloads smaller than this are stored in full and not deduplicated.
        package_bytes: A task rolls over to a new archive at this size or at ``package_records``
            records. The record limit bounds the index, which must be sorted in memory.
        captured_at: Capture timestamp of the records. Defaults to the time of the call.
    """

    min_revisit_bytes: int = 100
    package_bytes: int = 2**30
    package_records: int = 250_000
    compression_level: int = 3
    captured_at: datetime | None = None


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page and return each ``archive`` URI with its ``records`` count.

    Among pages with the same payload, the one with the smallest ID is written as a response and the
    rest as revisits. Null IDs sort last, the URL breaks ties, and rows that match the original on
    ID, URL and payload are all responses. Null HTML becomes an empty payload, and a null ID or URL
    omits its header. Other columns are ignored, and an empty input writes no archives.

    Each task attempt writes to unique file names. The returned manifest, stored in
    ``output_dir/manifest``, lists only archives from committed attempts, so losing an executor does
    not create duplicates. ``output_dir`` must not already contain a manifest, and must be on a
    filesystem that PyArrow can access from every task.
    """
    spark = pages_df.sparkSession
    fs, output_path = filesystem.resolve(spark, output_dir)
    fs.mkdirs(output_path)
    base_uri = fs.makeQualified(output_path).toUri().toASCIIString()
    captured_at = (settings.captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        for first_record in records:
            archive = f"{base_uri}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                archive, chain([first_record], records), captured_at, settings
            )
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    payloads_df = pages_df.select(
        named(id_column).cast("long").alias("page_id"),
        sanitize_utf8(url_column).alias("url"),
        coalesce(named(html_column).cast("binary"), lit(b"")).alias("payload"),
    )
    manifest_df = _deduplicate_payloads(
        repartition_if_small(payloads_df), settings
    ).mapInArrow(write_partition, "archive string, records bigint")
    manifest_path = filesystem.join(output_dir, MANIFEST_NAME)
    manifest_df.write.parquet(manifest_path)
    return spark.read.schema(manifest_df.schema).parquet(manifest_path)


def _deduplicate_payloads(
    payloads_df: DataFrame, settings: ArchiveSettings
) -> DataFrame:
    """Add ``digest`` and ``size``, and replace duplicate payloads with an ``original`` reference."""
    hashed_df = payloads_df.selectExpr(
        "*",
        *fields(
            digest="sha2(payload, 256)",
            size="length(payload)",
            page="struct(page_id IS NULL AS unnamed, page_id, url)",
        ),
    )
    originals_df, metrics = materialize_with_metrics(
        hashed_df.filter(f"size >= {settings.min_revisit_bytes}")
        .groupBy("digest")
        .agg(*measures(first="min(page)", pages="count(*)"))
        .filter("pages > 1"),
        bytes="coalesce(sum(200 + coalesce(octet_length(first.url), 0)), 0)",
    )
    if metrics["bytes"] <= _MAX_BROADCAST_BYTES:
        joined_df = hashed_df.join(broadcast(originals_df), "digest", "left")
    else:
        joined_df = skew_aware_lookup_join(hashed_df, originals_df, "digest", "left")
    return joined_df.selectExpr(
        *("page_id", "url", "digest", "size"),
        *fields(
            original="nullif(first, page)", payload="if(original IS NULL, payload, X'')"
        ),
    )


def _write_package(
    archive: str,
    pages: Iterator[dict],
    captured_at: datetime,
    settings: ArchiveSettings,
) -> int:
    """Write ``pages`` until exhausted or the archive is full, and return the record count."""
    fs, path = resolve_filesystem(archive)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with (
        fs.open_output_stream(path, buffer_size=2**20) as sink,
        zipfile.ZipFile(sink, "w") as zip_file,
    ):
        with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record = _encode_page(page, date, settings.compression_level)
                index_entry = {
                    "mime": "warc/revisit" if page["original"] else "text/html",
                    "status": 200,
                    "digest": f"sha256:{page['digest']}",
                    "length": len(record),
                    "offset": offset,
                    "filename": _WARC_NAME,
                }
                index_lines.append(
                    format_index_line(escape_uri(page["url"]), timestamp, index_entry)
                )
                offset += warc.write(record)
                checksum.update(record)
                if (
                    offset >= settings.package_bytes
                    or len(index_lines) >= settings.package_records
                ):
                    break

        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr("indexes/index.cdxj", index)
        resources = [
            _build_resource_entry(
                f"archive/{_WARC_NAME}", checksum.hexdigest(), offset
            ),
            _build_resource_entry(
                "indexes/index.cdxj", hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        descriptor = {"profile": "data-package", "resources": resources}
        zip_file.writestr(
            "datapackage.json", json.dumps(descriptor), zipfile.ZIP_DEFLATED
        )
    return len(index_lines)


def _build_resource_entry(path: str, digest: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{digest}", "bytes": size}


def _encode_page(page: dict, date: str, compression_level: int) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers,
        _HTTP_HEADER_TEMPLATE % page["size"] + page["payload"],
        compression_level,
    )


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic ID, so a revisit can reference a record written by another task."""
    name = repr((page["page_id"], page["url"], digest, date))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
