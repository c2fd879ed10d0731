"""Encode and decode individual WARC records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)"
)


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as an independently readable gzip member, omitting null headers."""
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compression_level,
        _GZIP_WBITS,
    )


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a plain or gzipped record into its headers (with lowercase names) and payload.

    For an HTTP message, the payload is the body exactly as stored.
    """
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_WBITS)
    header_bytes, _, remainder = data.partition(_HEADER_TERMINATOR)
    version, *header_lines = header_bytes.decode(errors="replace").split("\r\n")
    header_fields = (line.partition(":") for line in header_lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in header_fields}
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(remainder):
        raise ValueError("The index does not point at a whole WARC record.")
    if headers.get("content-type", "").startswith("application/http"):
        return headers, remainder[:content_length].partition(_HEADER_TERMINATOR)[2]
    return headers, remainder[:content_length]


def escape_uri(url: str | None) -> str | None:
    """Percent-encode spaces and control characters so that ``url`` is safe in a header line."""
    return url and _UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)


def format_index_line(
    url: str | None, timestamp: str, metadata: Mapping[str, object]
) -> str:
    """Format a CDXJ line. The key reverses the host labels so that a site's lines sort together."""
    host, path = _HOST_AND_PATH_PATTERN.match((url or "").lower()).groups()
    surt_key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    return f"{surt_key} {timestamp} {json.dumps({'url': url, **metadata})}\n"


def parse_index(chunks: Iterable[bytes], gzipped: bool) -> Iterator[dict]:
    """Yield the JSON metadata of each line of a CDXJ index streamed in arbitrary ``chunks``."""
    partial_line = b""
    for chunk in _decompress_gzip(chunks) if gzipped else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from _parse_lines(lines)
    yield from _parse_lines([partial_line])


def _parse_lines(lines: list[bytes]) -> Iterator[dict]:
    entries = (
        line for line in lines if line.strip() and not line.startswith(b"!meta ")
    )
    return (json.loads(line.split(b" ", 2)[-1]) for line in entries)


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of one or more gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
