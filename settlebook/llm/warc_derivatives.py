"""Derive metadata and plain-text records from WARC responses.

Each response produces a ``metadata`` record, whose JSON holds its WARC and HTTP headers, digests,
title and links, and a ``conversion`` record with its text. Both reference the response in
``WARC-Refers-To``. They are built with column expressions and require no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    inline_outer,
    left,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    sha1,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from settlebook.llm.warc_responses import parse_responses

_RECORD_TERMINATOR = "\r\n\r\n"
# The base-32 digits produced by Spark's conv(), and the standard RFC 4648 Base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_derivatives(archives_df: DataFrame) -> DataFrame:
    """Return one row per derived record for ``(path, content)`` input (see ``parse_responses``).

    ``record`` is the full WARC record. The other columns are the source's ``path``, ``offset`` and
    ``problem``, plus ``record_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``block_digest``, ``source_block_digest`` and ``source_payload_digest``. Digests declared by
    the source are kept verbatim, and missing ones are computed. IDs and dates depend only on the
    source, so reruns and duplicate rows produce identical records.

    A non-text response produces only a metadata record, and an empty page has an empty conversion
    record. Pages are never truncated. A response with no ID is referenced by its block digest, and
    a missing date defaults to the Unix epoch. Corrupt framing produces a row with ``problem`` set
    and a null record. Null or empty content produces no rows, a null path stays null, and other
    columns are ignored.
    """
    return derive_records(parse_responses(archives_df))


def derive_records(responses_df: DataFrame) -> DataFrame:
    """Like ``build_derivatives``, but for parsed responses, as returned by ``read_responses``."""
    computed_digest = _base32_sha1(F.hex("block_sha1"))
    responses_df = responses_df.withColumns(
        {
            "refers_to": coalesce(
                _get_source_header("WARC-Record-ID"),
                concat(lit("<urn:"), computed_digest, lit(">")),
            ),
            "target_uri": _get_source_header("WARC-Target-URI"),
            "date": coalesce(_get_source_header("WARC-Date"), lit(_UNKNOWN_DATE)),
            "source_block_digest": coalesce(
                _get_source_header("WARC-Block-Digest"), computed_digest
            ),
            "source_payload_digest": coalesce(
                _get_source_header("WARC-Payload-Digest"),
                _base32_sha1(F.hex("payload_sha1")),
            ),
        }
    )
    envelope = struct(
        struct("path", "offset").alias("container"),
        col("source_block_digest").alias("block_digest"),
        col("source_payload_digest").alias("payload_digest"),
        *["warc_headers", "status", "http_headers", "title", "links", "problem"],
    )
    metadata = _block("metadata", "application/json", to_json(envelope))
    conversion = _block("conversion", "text/plain; charset=utf-8", col("text"))
    blocks = array(
        when(col("refers_to").isNotNull(), metadata),
        when(col("text").isNotNull(), conversion),
    )
    derived_df = responses_df.select(
        "*", inline_outer(array_compact(blocks))
    ).withColumns(
        {
            "record_id": _record_id(col("record_type")),
            "block_digest": warc_sha1_digest(col("block")),
        }
    )
    has_conversion = (col("record_type") == "metadata") & col("text").isNotNull()
    headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": when(has_conversion, _record_id(lit("conversion"))),
        "WARC-Source-Block-Digest": col("source_block_digest"),
        "WARC-Source-Payload-Digest": col("source_payload_digest"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    return derived_df.select(
        *[
            "path",
            "offset",
            "problem",
            "record_type",
            "record_id",
            "refers_to",
            "target_uri",
        ],
        *["block_digest", "source_block_digest", "source_payload_digest"],
        build_warc_record(headers, col("block")).alias("record"),
    )


def write_derivatives(derived_df: DataFrame, output_dir: str) -> None:
    """Write the records to a new directory as gzipped WARC files, partitioned by record type."""
    records_df = derived_df.filter(col("record").isNotNull())
    # Strip the record terminator, since the writer appends it again as the line separator.
    unterminated_record = left("record", length("record") - len(_RECORD_TERMINATOR))
    writer = records_df.select(unterminated_record, "record_type").write.partitionBy(
        "record_type"
    )
    writer.text(output_dir, compression="gzip", lineSep=_RECORD_TERMINATOR)


def build_warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """A whole record with its ``Content-Length``. Null headers are left out."""
    fields = {**headers, "Content-Length": octet_length(block).cast("string")}
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    header_text = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(header_text, lit(_RECORD_TERMINATOR), block, lit(_RECORD_TERMINATOR))


def warc_sha1_digest(content: Column) -> Column:
    """Return the content's digest in WARC format: ``sha1:`` followed by Base32."""
    return _base32_sha1(sha1(content))


def uuid5_record_id(name: Column) -> Column:
    """Build a record ID from the version 5 UUID of ``name`` in the URL namespace."""

    def format_uuid(digits: Column) -> Column:
        variant = translate(digits.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            digits.substr(*span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    return when(name.isNotNull(), transform(array(digest), format_uuid)[0])


def _record_id(record_type: Column) -> Column:
    return uuid5_record_id(concat("refers_to", "source_block_digest", record_type))


def _block(record_type: str, content_type: str, block: Column) -> Column:
    return struct(
        lit(record_type).alias("record_type"),
        lit(content_type).alias("content_type"),
        block.alias("block"),
    )


def _get_source_header(name: str) -> Column:
    matches = F.filter(
        "warc_headers", lambda header: lower(header["name"]) == name.lower()
    )
    return nullif(get(matches, 0)["value"], lit(""))


def _base32_sha1(hex_digest: Column) -> Column:
    def to_base32hex(digits: Column) -> Column:
        """Convert each group of ten hex digits to eight base-32 digits."""
        groups = [digits.substr(start, 10) for start in (1, 11, 21, 31)]
        return concat(*[lpad(conv(group, 16, 32), 8, "0") for group in groups])

    encoded = transform(array(hex_digest), to_base32hex)[0]
    return concat(
        lit("sha1:"), translate(encoded, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
    )
