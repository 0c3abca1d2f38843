"""Parse HTTP responses in WARC data (ISO 28500) into headers, digests, text and links."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.llm.blocks import BLOCK_BYTES, ddl_to_arrow_schema
from settlebook.llm.html_text import Page, parse_html
from settlebook.llm.warc_framing import (
    Headers,
    field,
    read_headers,
    read_records,
    decompress_chunks,
)

_HEADERS_TYPE = "array<struct<name: string, value: string>>"
_RESPONSES_SCHEMA = (
    f"path string, offset long, warc_headers {_HEADERS_TYPE}, status int, http_headers {_HEADERS_TYPE}, "
    "block_sha1 binary, payload_sha1 binary, title string, text string, "
    "links array<struct<element: string, url: string>>, problem string"
)

# Payloads that decompress beyond this size are flagged to avoid exhausting a task's memory.
_MAX_DECOMPRESSED_BYTES = 256 << 20
# Minimum size counted per row, so that a batch of empty pages is also bounded.
_ROW_OVERHEAD_BYTES = 512
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DIGEST_ALGORITHMS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
}
_MARKUP_TYPES = ("", "text/html", "application/xhtml+xml")
# This occurs twice in every record, so splitting on it never yields a chunk larger than a record.
_SEPARATOR = b"\r\n\r\n"

# One (path, byte chunks) pair per archive.
_Archives = Iterator[tuple[str | None, Iterable[bytes | None]]]


class _CorruptRecordError(Exception):
    """Raised when a response cannot be parsed. The argument is the ``problem`` code to report."""


def parse_responses(archives_df: DataFrame) -> DataFrame:
    """Return one row per response record in ``(path, content)`` input, as read by ``binaryFile``.

    ``content`` holds any number of complete records, plain or gzipped, and is parsed one record at
    a time. ``offset`` is measured in uncompressed bytes. Other record types are skipped.

    ``problem`` is null unless a row is unreliable or has no text: ``digest_mismatch``,
    ``not_http``, ``bad_encoding`` or ``not_text``. Corrupt framing or a corrupt gzip member
    produces a ``bad_record`` or ``truncated`` row at that offset. Parsing then resumes at the next
    record, even if it falls within the range of an incorrect ``Content-Length``.
    """
    contents_df = archives_df.select(
        col("path").cast("string"), col("content").cast("binary")
    )
    return contents_df.mapInArrow(
        partial(_parse_contents, ddl_to_arrow_schema(_RESPONSES_SCHEMA)),
        _RESPONSES_SCHEMA,
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files from a directory or glob, with the same output as ``parse_responses``.

    A ``.gz`` file of any size is streamed through one task in chunks, which stay in order because
    Spark's text source never splits gzip files. Corrupt gzip fails the read, as with any Spark
    source; use ``parse_responses`` to recover such a file. Other files are loaded in full.
    """
    file_path = col("_metadata.file_path").alias("path")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    chunks_df = spark.read.text(path, lineSep=_SEPARATOR.decode()).filter(is_gzipped)
    gzip_responses_df = chunks_df.select(
        file_path, col("value").cast("binary").alias("content")
    ).mapInArrow(
        partial(_parse_file_chunks, ddl_to_arrow_schema(_RESPONSES_SCHEMA)),
        _RESPONSES_SCHEMA,
    )
    other_files_df = spark.read.format("binaryFile").load(path).filter(~is_gzipped)
    return gzip_responses_df.union(
        parse_responses(other_files_df.select(file_path, "content"))
    )


def _parse_contents(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _responses(
        schema, ((path, decompress_chunks(content)) for path, content in _rows(batches))
    )


def _parse_file_chunks(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def restore_separators(chunks: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
        return (
            _SEPARATOR + chunk if i else chunk for i, (_, chunk) in enumerate(chunks)
        )

    files = groupby(_rows(batches), itemgetter(0))
    return _responses(
        schema, ((path, restore_separators(chunks)) for path, chunks in files)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, bytes]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path, content.as_py() or b""


def _responses(schema: pa.Schema, archives: _Archives) -> Iterator[pa.RecordBatch]:
    """Yield response and error rows from all archives in batches of about ``BLOCK_BYTES``."""
    rows, buffered_bytes = [], 0
    for path, chunks in archives:
        for offset, headers, block, problem in read_records(chunks):
            if not problem and field(headers, "warc-type").lower() != "response":
                continue
            columns = (
                {"problem": problem} if problem else _parse_response(headers, block)
            )
            rows.append({"path": path, "offset": offset, **columns})
            buffered_bytes += max(
                len(block), len(columns.get("text", "")), _ROW_OVERHEAD_BYTES
            )
            if buffered_bytes > BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_response(headers: Headers, block: bytes) -> dict:
    columns = {"warc_headers": headers, "block_sha1": hashlib.sha1(block).digest()}
    digests_valid = _digest_matches(field(headers, "warc-block-digest"), block)
    stream = io.BytesIO(block)
    try:
        if not (status_match := _STATUS_LINE_PATTERN.match(stream.readline())):
            raise _CorruptRecordError("not_http")
        http_headers = read_headers(stream)
        body = stream.read()
        columns |= {"status": int(status_match[1]), "http_headers": http_headers}
        is_chunked = "chunked" in field(http_headers, "transfer-encoding").lower()
        payload = _decode_chunked(body) if is_chunked else body
        columns["payload_sha1"] = hashlib.sha1(payload).digest()
        # Crawlers differ on whether this digest covers the chunk framing.
        expected_digest = field(headers, "warc-payload-digest")
        digests_valid &= _digest_matches(expected_digest, payload) or _digest_matches(
            expected_digest, body
        )
        columns |= _parse_page(http_headers, payload)._asdict()
    except _CorruptRecordError as error:
        columns["problem"] = error.args[0]
    return columns if digests_valid else columns | {"problem": "digest_mismatch"}


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Check content against a hex or Base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = _DIGEST_ALGORITHMS[algorithm](content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.match(rb"[0-9a-fA-F]{1,8}(?=\s*[;\n])", stream.readline()):
        chunks.append(stream.read(int(size_match[0], 16)))
        stream.readline()
    # Some crawlers remove the chunk framing but leave the Transfer-Encoding header.
    return b"".join(chunks) if chunks else body


def _parse_page(http_headers: Headers, payload: bytes) -> Page:
    content_type = field(http_headers, "content-type")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_MARKUP_TYPES, "text/plain"):
        raise _CorruptRecordError("not_text")
    if field(http_headers, "content-encoding").lower() not in ("", "identity"):
        payload = _decompress_payload(payload)
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(payload, 0, 1024)
    try:
        text = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
        text.encode()
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if media_type in _MARKUP_TYPES else Page(None, text, [])


def _decompress_payload(payload: bytes) -> bytes:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        decompressed = decompressor.decompress(payload, _MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        raise _CorruptRecordError("bad_encoding") from None
    if not decompressor.eof:
        raise _CorruptRecordError("bad_encoding")
    return decompressed
