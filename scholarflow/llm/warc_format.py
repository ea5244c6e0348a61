"""Encode and decode WARC 1.1 records, and find the boundaries of candidate records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

RECORD_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"

_CRLF = b"\r\n"
_DOUBLE_CRLF = _CRLF * 2
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")


class _HeaderInfo(NamedTuple):
    """The end offset of a header section and, if it is well-formed, the offset and value of its last Content-Length."""

    end: int = -1
    length_at: int = -1
    length: bytes = b""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, as a standalone gzip member if ``compress`` is set."""
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )
    return zlib.compress(record, level=1, wbits=31) if compress else record


def decode_records(
    raw_bytes: bytes, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, keyed by lowercase name, and the content block of each record in a validated byte range."""
    data = gzip.decompress(raw_bytes) if compressed else raw_bytes
    start = 0
    while start < len(data):
        header_end = data.index(_DOUBLE_CRLF, start)
        headers = parse_headers(data[start:header_end])
        block_end = header_end + len(_DOUBLE_CRLF) + int(headers["content-length"])
        if block_end < header_end or not data.startswith(_DOUBLE_CRLF, block_end):
            raise ValueError(
                f"record {headers.get('warc-record-id')} is not as long as it says"
            )
        yield headers, data[header_end + len(_DOUBLE_CRLF) : block_end]
        start = block_end + len(_DOUBLE_CRLF)


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its headers and payload."""
    header_bytes, _, payload = block.partition(_DOUBLE_CRLF)
    return parse_headers(header_bytes), payload


def parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


def find_record_bounds(
    stream: BinaryIO, offsets: Sequence[int], file_size: int, compressed: bool
) -> list[tuple[int, int]]:
    """Return ``(offset, end)`` for each of the ascending offsets at which a well-formed record of any size starts."""
    bounds, header = [], _HeaderInfo()
    for offset in offsets:
        stream.seek(offset)
        end = _find_gzip_member_end(stream) if compressed else None
        if not compressed and _VERSION_PATTERN.fullmatch(stream.readline(16)):
            # Candidates in the same header section reuse its parse, so many false positives still take linear time.
            header = (
                header
                if (start := stream.tell()) <= header.end
                else _read_header_info(stream, start)
            )
            end = (
                _find_block_end(stream, header, file_size)
                if header.length_at >= start
                else None
            )
        if end:
            bounds.append((offset, end))
    return bounds


def _read_header_info(stream: BinaryIO, position: int) -> _HeaderInfo:
    length_offset = -1
    length = b""
    in_length_field = False
    while (line := stream.readline()) != _CRLF:
        name, colon, value = line.partition(b":")
        if line.startswith((b" ", b"\t")):
            length += line * in_length_field
        elif not colon:
            return _HeaderInfo(position)
        elif in_length_field := name.lower() == b"content-length":
            length_offset, length = position, value
        position += len(line)
    return _HeaderInfo(position, length_offset, length.strip())


def _find_block_end(
    stream: BinaryIO, header: _HeaderInfo, file_size: int
) -> int | None:
    if (
        not re.fullmatch(b"[0-9]{1,18}", header.length)
        or header.end + len(_CRLF) + int(header.length) > file_size
    ):
        return None
    stream.seek(header.end + len(_CRLF) + int(header.length))
    return stream.tell() if stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF else None


def _find_gzip_member_end(stream: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    while not decompressor.eof:
        chunk = stream.read(4096)
        try:
            prefix = (prefix + decompressor.decompress(chunk)[: len(RECORD_MAGIC)])[
                : len(RECORD_MAGIC)
            ]
        except zlib.error:
            return None
        if not chunk or not RECORD_MAGIC.startswith(prefix):
            return None
    return (
        stream.tell() - len(decompressor.unused_data)
        if prefix == RECORD_MAGIC
        else None
    )
