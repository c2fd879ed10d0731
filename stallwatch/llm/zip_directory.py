"""Locate the members of a ZIP file with a few range reads, following the ZIP specification.

Only the end of the file and its central directory are read. A member's bytes can then be
addressed in place, including in object stores and in archives larger than 4 GB.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields used here."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("A ZIP record is not where the directory says it is.")
        return unpack_from(self.fields, data, offset + len(self.signature))


# Disk number, directory size, directory offset, comment length.
_EOCD = _RecordLayout(b"PK\x05\x06", "<H6xIIH")
# Offset of the ZIP64 end of central directory (EOCD) record.
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
# Disk number, directory size, directory offset.
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<12xI20xQQ")
# Flags, method, CRC-32, compressed size, uncompressed size, lengths of name, extra field and
# comment, local header offset.
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
# Lengths of name and extra field.
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_READ_CHUNK_BYTES = 2**20


class ZipMember(NamedTuple):
    """Central directory metadata for one file in a ZIP archive."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of a ZIP or ZIP64 file. Raises ``ValueError`` if corrupt or not a ZIP."""
    directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    members, pos = [], 0
    while pos < directory_size:
        (
            flags,
            method,
            crc,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        name_pos = pos + _CENTRAL_DIRECTORY_HEADER.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        members.append(
            ZipMember(
                name,
                method,
                crc,
                *_resolve_zip64_values(
                    [uncompressed_size, compressed_size, header_offset], extra
                ),
            )
        )
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. The local header's length is only recorded there."""
    lengths = _LOCAL_HEADER.unpack(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + sum(lengths)


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the contents of a stored or deflated member in chunks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"The member {member.name} is neither stored nor deflated.")
    data_offset = read_data_offset(file, member)
    crc = 0
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for pos in range(0, member.stored_size, _READ_CHUNK_BYTES):
        chunk = file.read_at(
            min(_READ_CHUNK_BYTES, member.stored_size - pos), data_offset + pos
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"The member {member.name} fails its checksum.")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD record is the one whose
    # comment ends exactly at the end of the file.
    pos = len(tail) - _EOCD.size + 1
    while (pos := tail.rfind(_EOCD.signature, 0, max(0, pos + 3))) >= 0:
        disk_number, size, offset, comment_length = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_length == len(tail):
            break
    else:
        raise ValueError("The file does not end in a ZIP directory.")

    if pos >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, pos - _ZIP64_EOCD_LOCATOR.size
    ):
        [eocd_offset] = _ZIP64_EOCD_LOCATOR.unpack(tail, pos - _ZIP64_EOCD_LOCATOR.size)
        disk_number, size, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, eocd_offset)
        )
    if disk_number or offset + size > file.size():
        raise ValueError("The ZIP directory lies outside this file.")
    return size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each of ``values`` that overflowed 32 bits by its entry in the ZIP64 extra field."""
    num_overflowed = values.count(_ZIP64_SENTINEL)
    pos = 0
    while num_overflowed and pos + 4 <= len(extra):
        field_id, size = unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID and size >= 8 * num_overflowed:
            zip64_values = iter(unpack_from(f"<{num_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values
