"""Locate ZIP members from the central directory using a few small reads, without extracting the archive."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _ZipRecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) - offset < self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset)


# Record layouts from the ZIP specification. Unused fields are skipped as padding.
_END_RECORD = _ZipRecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _ZipRecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_RECORD = _ZipRecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _ZipRecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipRecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

READ_BYTES = 2**20


class Member(NamedTuple):
    """A file in the package: `size` bytes starting at `offset`, compressed with `method`."""

    name: str
    method: int
    offset: int
    size: int


def _read_central_directory(file: pa.NativeFile) -> bytes:
    """Read the central directory, located by the ZIP64 end record if present or the standard end record otherwise."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The trailing comment may also contain the signature. The real record and its comment end exactly at EOF.
    search_end = len(tail) - _END_RECORD.size + len(_END_RECORD.signature)
    while (pos := tail.rfind(_END_RECORD.signature, 0, max(search_end, 0))) >= 0:
        size, offset, comment_size = _END_RECORD.read(tail, pos)
        if pos + _END_RECORD.size + comment_size == len(tail):
            break
        search_end = pos
    else:
        raise ValueError("not a complete ZIP file")
    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        (zip64_end_offset,) = _ZIP64_LOCATOR.read(tail, pos - _ZIP64_LOCATOR.size)
        size, offset = _ZIP64_END_RECORD.read(
            file.read_at(_ZIP64_END_RECORD.size, zip64_end_offset)
        )
    return file.read_at(size, offset)


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the values in an entry's ZIP64 extra field, which replace its overflowed fields in order."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    directory, pos = _read_central_directory(file), 0
    while pos < len(directory):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _DIRECTORY_ENTRY.read(directory, pos)
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        zip64_values = _iter_zip64_values(
            directory[pos + name_size : pos + name_size + extra_size]
        )
        pos += name_size + extra_size + comment_size
        if flags & _ENCRYPTED or method not in (STORED, DEFLATED):
            raise ValueError(f"{name} is encrypted, or neither stored nor deflated")
        _, size, header_offset = (
            next(zip64_values, value) if value == _IN_ZIP64_FIELD else value
            for value in (uncompressed_size, size, header_offset)
        )
        # The local header repeats the name, and its extra field may differ in length from the directory entry's.
        name_size, extra_size = _LOCAL_HEADER.read(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + name_size + extra_size,
            size,
        )


def iter_content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member or stored byte range in chunks, inflating if needed and gunzipping if its name ends in `.gz`."""
    end = member.offset + member.size
    chunks = (
        file.read_at(min(READ_BYTES, end - offset), offset)
        for offset in range(member.offset, end, READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    return (
        _inflate(chunks, zlib.MAX_WBITS | 16) if member.name.endswith(".gz") else chunks
    )


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (decompressor.unconsumed_tail, decompressor)
            )
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("a compressed stream is cut off")
