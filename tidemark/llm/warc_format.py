"""Encode WARC records (ISO 28500) as gzip members, and scan for members from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_MAX_HEADER_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names. `end` is the file offset of the next record."""

    headers: dict[str, str]
    block: bytes
    end: int


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Encode a WARC or HTTP message, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body."""
    head, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a WARC record and compress it as a single gzip member."""
    record = encode_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


class ArchiveScanner:
    """Reads records from a byte range of a seekable `.warc.gz` file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[tuple[int, WarcRecord | None]]:
        """Yield `(offset, record)` for each gzip member that starts in the range.

        A record of None marks the start of corrupt data. Contiguous ranges that cover a file yield
        each entry exactly once. To guarantee this, a range also reads members past its end that
        their own range cannot confirm because corrupt data follows too closely.
        """
        offset = self._next_member(start, end) if start else 0
        while offset is not None and offset < self._size:
            if offset >= end and self._is_confirmed(offset):
                return
            record = self._record_at(offset)
            yield offset, record
            offset = record.end if record else self._next_member(offset + 1, end)

    def _next_member(self, start: int, end: int) -> int | None:
        while start < end:
            magic_pos = self._read(start, _STEP_BYTES + len(GZIP_MAGIC)).find(
                GZIP_MAGIC
            )
            if (
                magic_pos >= 0
                and start + magic_pos < end
                and self._is_confirmed(start + magic_pos)
            ):
                return start + magic_pos
            start += magic_pos + 1 if magic_pos >= 0 else _STEP_BYTES
        return None

    def _is_confirmed(self, offset: int) -> bool:
        """Return whether a top-level gzip member starts at `offset`.

        An archive nested in a payload can appear verbatim in stored deflate blocks. Its members
        decode successfully, but do not chain past the end of that block or to the end of the file.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at `offset`; return None if its checksum, headers or length are invalid.

        Headers are validated first, and decompression stops as soon as the data exceeds the
        declared length.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        headers = None
        block_start = _MAX_HEADER_BYTES
        length = 0
        while not decompressor.eof:
            chunk = self._read(offset, _STEP_BYTES)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                data[: len(_VERSION_PREFIX)]
            ):
                return None
            if (
                headers is None
                and (header_end := data.find(_BLANK_LINE, 0, _MAX_HEADER_BYTES)) >= 0
            ):
                headers, _ = parse_message(data[:header_end])
                block_start = header_end + len(_BLANK_LINE)
                length = _parse_block_length(headers)
            if length is None or len(data) > block_start + length + len(_BLANK_LINE):
                return None
            offset += len(chunk) - len(decompressor.unused_data)
        block = bytes(memoryview(data)[block_start : block_start + length])
        is_complete = len(block) == length and data[block_start + length :] in (
            _BLANK_LINE,
            b"",
        )
        return WarcRecord(headers, block, offset) if headers and is_complete else None

    def _read(self, offset: int, length: int) -> bytes:
        length = max(min(length, self._size - offset), 0)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - length:
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(_BUFFER_BYTES), offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _parse_block_length(headers: Mapping[str, str]) -> int | None:
    """Return the declared Content-Length, or None if these are not valid WARC record headers."""
    length_match = re.fullmatch("[0-9]{1,20}", headers.get("content-length", ""))
    return int(length_match[0]) if length_match and "warc-type" in headers else None
