"""Tests for WACZ round trips and reading externally written archives. All pages are synthetic."""

import gzip
import hashlib
import json
import zipfile
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm.archive_reader import read_index, read_records, resolve_revisits
from stallwatch.llm.archive_writer import ArchiveSettings, write_archives
from stallwatch.llm.definitions import ARCHIVED_PAGES
from stallwatch.llm.queries import archived_pages
from stallwatch.llm.zip_directory import read_central_directory, stream_member
from tests.llm import corpora

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROWS = [
    *(
        (i, f"https://www.example.org/{i}", f"<p>{i % 9}</p>" * 40)
        for i in range(40, 0, -1)
    ),
    *((i, "https://example.org/hot", "é" * 50) for i in range(100, 200)),
    *((i, "https://example.org/small", "x" * 99) for i in (200, 201)),
    (202, None, None),
    (203, "", ""),
    (-204, "https://example.org/é", "WARC/1.1\r\n\r\nPK\x05\x06\x00\r\n\r\n" * 200_000),
    *[(205, "https://example.org/twice", "y" * 100)] * 2,
    (None, "https://example.org/nameless", "y" * 100),
]


def build_external_warc_record(record_type, body, *headers):
    header_block = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *headers,
            f"Content-Length: {len(body)}",
        ]
    )
    return header_block.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_external_archive(
    path, warc_method=zipfile.ZIP_STORED, with_index=True, shift=0
):
    """Write a WACZ with a plain WARC, a gzipped WARC and a gzipped index that is also deflated."""
    warcs = {
        "a.warc": [
            build_external_warc_record("resource", b"one"),
            build_external_warc_record("resource", b"t\r\n\r\nwo"),
        ],
        "b.warc.gz": [
            gzip.compress(
                build_external_warc_record("revisit", b"", "WARC-Refers-To: <urn:gone>")
            )
        ],
    }
    index_lines = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"PK\x05\x06 is also in this comment, far enough from its end"
        for name, records in warcs.items():
            archive.writestr(f"archive/{name}", b"".join(records), warc_method)
            for i, record in enumerate(records):
                location = {
                    "offset": str(shift + len(b"".join(records[:i]))),
                    "length": len(record),
                }
                index_lines.append(
                    f"key 2020 {json.dumps({'filename': name, **location})}\n".encode()
                )
        if with_index:
            index = b"".join(map(gzip.compress, index_lines))
            archive.writestr("indexes/índex.cdx.gz", index, zipfile.ZIP_DEFLATED)
    return path


def make_archive_paths_df(spark, *paths):
    return create_local_dataframe(
        spark, [[path and path.as_uri()] for path in paths], "archive string"
    )


def test_round_trip_preserves_pages(spark, tmp_path, no_broadcasts):
    pages_df = corpora.with_conflicting_columns(
        create_local_dataframe(spark, ROWS, PAGES_SCHEMA)
    )
    output_dir = tmp_path / "a b"
    archives_df = write_archives(
        pages_df, str(output_dir), ArchiveSettings(package_records=7)
    )
    (output_dir / "left-by-a-lost-executor.wacz").write_bytes(b"PK")
    assert max(row.records for row in archives_df.collect()) == 7

    index_df = read_index(archives_df)
    records = resolve_revisits(read_records(index_df, task_bytes=20_000)).collect()

    expected = Counter(
        (page_id, url, (text or "").encode()) for page_id, url, text in ROWS
    )
    assert Counter((row.page_id, row.url, row.payload) for row in records) == expected
    filtered_records = read_records(
        index_df.filter("url LIKE '%/3' OR url LIKE '%/small'")
    ).collect()
    assert sorted(row.page_id for row in filtered_records) == [3, 200, 201]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    pages_df = create_local_dataframe(spark, rows, PAGES_SCHEMA)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = (
        duckdb.connect().register("pages", pages_df.toArrow()).sql(ARCHIVED_PAGES)
    )
    actual_df = archived_pages(spark, str(tmp_path))
    assert actual_df.columns == expected.columns
    assert Counter(actual_df.collect()) == Counter(expected.fetchall())


def test_archive_is_readable_by_standard_tools_and_prevents_header_injection(
    spark, tmp_path
):
    pages_df = create_local_dataframe(
        spark, [(1, "http://example.org/a b\r\nWARC-Type: x", "<p>")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path))
    with zipfile.ZipFile(*tmp_path.glob("*.wacz")) as archive:
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        record = gzip.decompress(archive.read("archive/data.warc.gz"))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert (
        b"\r\nWARC-Target-URI: http://example.org/a%20b%0D%0AWARC-Type:%20x\r\n"
        in record
    )
    assert record.endswith(b"\r\n\r\n<p>\r\n\r\n")


@pytest.mark.parametrize("zip64_from", [2**31, 10])
def test_reads_externally_written_archives(spark, tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    path = write_external_archive(tmp_path / "foreign.wacz")
    assert (b"PK\x06\x06" in path.read_bytes()) == (zip64_from == 10)
    records_df = resolve_revisits(
        read_records(read_index(make_archive_paths_df(spark, path, None, path)))
    )
    assert Counter(row.payload for row in records_df.collect()) == Counter(
        [b"one", b"t\r\n\r\nwo", None]
    )


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    path = tmp_path / "sparse.zip"
    with Path.open(path, "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far.txt", "reached")
    with pa.OSFile(str(path)) as file:
        [member] = read_central_directory(file)
        assert member.header_offset == 5 * 2**30
        assert b"".join(stream_member(file, member)) == b"reached"


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ({"warc_method": zipfile.ZIP_DEFLATED}, "cannot be read in place"),
        ({"with_index": False}, "no index"),
        ({"shift": 1}, "points outside"),
    ],
)
def test_invalid_archive_error_includes_file_name(spark, tmp_path, flaw, complaint):
    with pytest.raises(PythonException, match=f"flawed.wacz: .*{complaint}"):
        read_index(
            make_archive_paths_df(
                spark, write_external_archive(tmp_path / "flawed.wacz", **flaw)
            )
        )


@pytest.mark.parametrize("kept_bytes", [0, 3, 300, -70])
def test_rejects_truncated_archive(tmp_path, kept_bytes):
    data = write_external_archive(tmp_path / "whole.wacz").read_bytes()[:kept_bytes]
    with pytest.raises(ValueError, match="ZIP"):
        read_central_directory(pa.BufferReader(data))
