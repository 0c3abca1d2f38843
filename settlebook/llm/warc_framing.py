"""Split a WARC byte stream into records, resynchronizing at the next record after corrupt data.

Only the current record is buffered, so the stream can be arbitrarily long.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_EMPTY_LINE_PATTERN = re.compile(rb"\n\r?\n")
_NON_WHITESPACE_PATTERN = re.compile(rb"\S")
# A block is followed by two line breaks. Fewer are accepted before the next record or EOF.
_BLOCK_END_PATTERN = re.compile(rb"\r?\n\r?\n|[\r\n]{0,3}(?:WARC/|\Z)")
# Upper bound on the match length of the patterns above.
_MARKER_BYTES = 16

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PADDING_PATTERN = re.compile(rb"\0*")
# Compressed bytes to decompress at a time. The output can be about 1,000 times larger.
_GZIP_CHUNK_BYTES = 16 << 10

Headers = list[tuple[str, str]]


class Record(NamedTuple):
    """A complete record, or a parse error (``problem``) for the bytes at ``offset``."""

    offset: int
    headers: Headers
    block: bytes = b""
    problem: str | None = None


def read_records(chunks: Iterable[bytes | None]) -> Iterator[Record]:
    """Yield records from consecutive archive chunks. A None chunk marks a gap of missing bytes."""
    buffer = _StreamBuffer(chunks)
    while True:
        problem = None
        while buffer.skip_to(
            _VERSION_LINE_PATTERN if problem else _NON_WHITESPACE_PATTERN
        ):
            record, size = _parse_next_record(buffer)
            buffer.skip(size)
            problem = record.problem
            yield record
        if not buffer.at_gap:
            return
        if not problem:
            yield Record(buffer.offset, [], problem="truncated")
        buffer.at_gap = False


def decompress_chunks(content: bytes) -> Iterator[bytes | None]:
    """Yield uncompressed chunks of plain or gzipped content, and None after a corrupt gzip member."""
    if not content.startswith(_GZIP_MAGIC):
        yield content
        return
    start = 0
    while 0 <= start < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        end = start
        while not decompressor.eof and (
            chunk := content[end : end + _GZIP_CHUNK_BYTES]
        ):
            end += len(chunk)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                break
        if decompressor.eof:
            start = _PADDING_PATTERN.match(
                content, end - len(decompressor.unused_data)
            ).end()
        else:
            yield None
            start = content.find(_GZIP_MAGIC, start + 1)


def read_headers(stream: BinaryIO) -> Headers:
    """Read headers up to the next empty line, preserving order and duplicates."""
    headers = []
    while (
        line := stream.readline()
        .decode(errors="replace")
        .rstrip("\r\n")
        .replace("\r", " ")
    ):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def field(headers: Headers, field_name: str) -> str:
    """Return the first value for the lowercase ``field_name``, or an empty string if absent."""
    return next((value for name, value in headers if name.lower() == field_name), "")


def _parse_next_record(buffer: _StreamBuffer) -> tuple[Record, int]:
    """Return the next record and the bytes to skip: 1 if corrupt, as its length is unreliable."""

    def make_error_result(problem: str) -> tuple[Record, int]:
        return Record(buffer.offset, [], problem=problem), 1

    buffer.fill(_MARKER_BYTES)
    if not (version_match := _VERSION_LINE_PATTERN.match(buffer.data)):
        return make_error_result("bad_record")
    if (start := buffer.end_of(_EMPTY_LINE_PATTERN)) is None:
        return make_error_result("truncated")
    headers = read_headers(io.BytesIO(buffer.data[version_match.end() : start]))
    content_length = field(headers, "content-length")
    overlaps_next_record = sum(name.lower() == "warc-type" for name, _ in headers) > 1
    if overlaps_next_record or not re.fullmatch(r"[0-9]{1,18}", content_length):
        return make_error_result("bad_record")
    end = start + int(content_length)
    buffer.fill(end + _MARKER_BYTES)
    if len(buffer.data) < end:
        return make_error_result("truncated")
    if not _BLOCK_END_PATTERN.match(buffer.data, end):
        return make_error_result("bad_record")
    return (
        Record(buffer.offset, headers, bytes(memoryview(buffer.data)[start:end])),
        end,
    )


class _StreamBuffer:
    """A buffer of stream bytes starting at ``offset`` that reads chunks only on demand."""

    def __init__(self, chunks: Iterable[bytes | None]):
        self._chunks = iter(chunks)
        self.data = bytearray()
        self.offset = 0
        self.at_gap = False

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes. Return False if a gap or EOF comes first."""
        while len(self.data) < size and not self.at_gap:
            try:
                chunk = next(self._chunks)
            except StopIteration:
                break
            self.at_gap = chunk is None
            self.data += chunk or b""
        return len(self.data) >= size

    def skip(self, size: int) -> None:
        del self.data[:size]
        self.offset += size

    def skip_to(self, pattern: re.Pattern[bytes]) -> bool:
        """Discard bytes before the next match. Return False if a gap or EOF comes first."""
        while not (match := pattern.search(self.data)):
            self.skip(max(len(self.data) - _MARKER_BYTES, 0))
            if not self.fill(len(self.data) + 1):
                self.skip(len(self.data))
                return False
        self.skip(match.start())
        return True

    def end_of(self, pattern: re.Pattern[bytes]) -> int | None:
        """Return the end index of the next match, or None if a gap or EOF comes first."""
        search_start = 0
        while not (match := pattern.search(self.data, search_start)):
            search_start = max(len(self.data) - _MARKER_BYTES, 0)
            if not self.fill(len(self.data) + 1):
                return None
        return match.end()
