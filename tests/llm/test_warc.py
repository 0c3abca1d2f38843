"""Tests that derived records are valid WARC, reference their response and keep its headers and digests.

All archives, including the corrupt ones, are synthetic.
"""

import base64
import gzip
import hashlib
import json
import random
import uuid
from itertools import islice, product, repeat

import pytest

from settlebook.llm.html_text import parse_html
from settlebook.llm.warc_derivatives import (
    build_derivatives,
    derive_records,
    write_derivatives,
)
from settlebook.llm.warc_framing import field, read_records, decompress_chunks
from settlebook.llm.warc_responses import read_responses
from tests.llm.support import SMALL_BATCH_SETTINGS, with_conflicting_columns
from tests.support import to_multiset, column, configured

HTML_HEADER = "Content-Type: text/html"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block, *headers, kind="response"):
    fields = [f"WARC-Type: {kind}", *headers, f"Content-Length: {len(block)}"]
    header_text = "\r\n".join(["WARC/1.0", *fields])
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def response(record_id, body, *headers):
    return record(make_http_response(body, *headers), f"WARC-Record-ID: {record_id}")


def parse_warc_strict(content):
    """Yield each record's headers and block, validating its version, terminator and digest."""
    while content:
        header_bytes, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert (version, rest[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        assert headers["WARC-Block-Digest"] == sha1(rest[:size])
        yield headers, rest[:size].decode()
        content = rest[size + 4 :]


def make_archives_df(spark, *contents):
    rows = [("a", content) for content in contents]
    return spark.createDataFrame(rows, "path string, content binary")


def get_texts_by_record_id(derived_df):
    records = column(derived_df.filter("record_type = 'conversion'"), "record")
    return {
        headers["WARC-Refers-To"]: text
        for headers, text in parse_warc_strict("".join(records).encode())
    }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>One\n  line</p><P>t<b>w</b>o<br>three", "One line\ntwo\nthree"),
        ('<script>"</p>"</script>a<style>b</style><!-- <p>c -->d', "ad"),
        ("<a title='>' href=x>1 < 2 &amp;&lt;p&gt; caf&eacute;", "1 < 2 &<p> café"),
        ("<!DOCTYPE html>seen<!-- never closed <p>", "seen"),
        ("<a it's>odd quote</a> &#" + "9" * 5_000, "odd quote &#" + "9" * 5_000),
        ("a" + '<a b="' * 50_000, "a"),
    ],
    ids=["blocks", "hidden", "entities", "open comment", "huge reference", "open tags"],
)
def test_parse_html_extracts_visible_text(html, text):
    assert parse_html(html).text == text


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    body = "<title>T&amp;é</title><p>Text <a href='/x?a=1&amp;b'>link</a><img src=i.png>".encode()
    block = make_http_response(
        body, HTML_HEADER, "Set-Cookie: a", "Set-Cookie: b,", " folded"
    )
    payload_digest = f"sha256:{hashlib.sha256(body).hexdigest()}"
    source_headers = {
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "warc-target-uri": "http://example.com/é",
        "WARC-Payload-Digest": payload_digest,
    }
    content = record(block, *map(": ".join, source_headers.items()))
    records = column(build_derivatives(make_archives_df(spark, content)), "record")
    (metadata, envelope), (conversion, text) = parse_warc_strict(
        "".join(records).encode()
    )

    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    for headers in (metadata, conversion):
        uuid_name = f"<urn:x:1>{sha1(block)}{headers['WARC-Type']}"
        assert (
            headers["WARC-Record-ID"]
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        )
        preserved_fields = [
            "WARC-Refers-To",
            "WARC-Date",
            "WARC-Target-URI",
            "WARC-Source-Payload-Digest",
        ]
        assert [headers[name] for name in preserved_fields] == list(
            source_headers.values()
        )
        assert headers["WARC-Source-Block-Digest"] == sha1(block)

    envelope = json.loads(envelope)
    assert (text, envelope["title"], envelope["status"]) == (
        "T&é\nText link",
        "T&é",
        200,
    )
    assert [link["url"] for link in envelope["links"]] == ["/x?a=1&b", "i.png"]
    assert [field["value"] for field in envelope["http_headers"]] == [
        "text/html",
        "a",
        "b, folded",
    ]
    assert [
        (field["name"], field["value"]) for field in envelope["warc_headers"][1:-1]
    ] == list(source_headers.items())


def test_payloads_are_decoded_according_to_headers(spark):
    long_text = "word " * 1_200_000
    content = b"".join(
        [
            record(b"software: test", kind="warcinfo"),
            response(
                "chunked",
                b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
                "Transfer-Encoding: chunked",
            ),
            response("zipped", gzip.compress(b"<p>z"), "Content-Encoding: gzip"),
            response("latin", b"\xe9", f"{HTML_HEADER}; charset=ISO-8859-1"),
            response("meta", b'<meta charset="cp1252">\x80'),
            response("unknown charset", b"a\xff", f"{HTML_HEADER}; charset=none"),
            response("plain", b"<p>\r\n\r\nWARC/1.0\r\n", "Content-Type: text/plain"),
            response("empty", b""),
            response("long", long_text.encode()),
        ]
    )
    assert get_texts_by_record_id(
        build_derivatives(make_archives_df(spark, content))
    ) == {
        "chunked": "abc",
        "zipped": "z",
        "latin": "é",
        "meta": "€",
        "unknown charset": "a\ufffd",
        "plain": "<p>\r\n\r\nWARC/1.0\r\n",
        "empty": "",
        "long": long_text.strip(),
    }


def test_reports_corruption_without_losing_earlier_records(spark):
    valid_record = response("sound", b"a")
    derived_df = build_derivatives(
        make_archives_df(
            spark,
            valid_record + valid_record[:-9],
            b"not an archive",
            gzip.compress(valid_record)[:30],
            record(b"no status line"),
            response("image", b"\x89PNG", "Content-Type: image/png"),
            response("broken", b"a", "Content-Encoding: gzip"),
            record(make_http_response(b"a"), f"WARC-Block-Digest: {sha1(b'other')}"),
        )
    )
    both_types = list(product([None, "digest_mismatch"], ["metadata", "conversion"]))
    metadata_only = [
        (problem, "metadata") for problem in ("not_http", "not_text", "bad_encoding")
    ]
    framing_errors = [("truncated", None), ("truncated", None), ("bad_record", None)]
    assert to_multiset(derived_df.select("problem", "record_type")) == to_multiset(
        both_types + metadata_only + framing_errors
    )
    assert all(
        (row.record is None) == (row.record_type is None)
        for row in derived_df.collect()
    )


def read_record_outcomes(chunks):
    return [
        (parsed.offset, parsed.problem or field(parsed.headers, "warc-record-id"))
        for parsed in read_records(chunks)
    ]


LOST_RECORD = response("lost", b"x" * 81)


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise\r\n" * 9, "bad_record"),
        (LOST_RECORD[:40], "bad_record"),
        (LOST_RECORD[:-30], "bad_record"),
        (LOST_RECORD.replace(b"Length: 100", b"Length: ten"), "bad_record"),
        (LOST_RECORD.replace(b"Length: 100", b"Length: 50"), "bad_record"),
        (LOST_RECORD.replace(b"Length: 100", b"Length: 150"), "bad_record"),
        (LOST_RECORD.replace(b"Length: 100", b"Length: 99999999999"), "truncated"),
    ],
    ids=[
        "noise",
        "cut head",
        "cut block",
        "no length",
        "too short",
        "too long",
        "past the end",
    ],
)
def test_reader_recovers_after_corruption_regardless_of_chunk_size(damaged, problem):
    first, second, third = (
        response(record_id, b"a") for record_id in ("one", "two", "three")
    )
    content = first + damaged + second + third
    resume_offset = len(first + damaged)
    expected = [
        (0, "one"),
        (len(first), problem),
        (resume_offset, "two"),
        (resume_offset + len(second), "three"),
    ]
    for size in (1, 7, len(content)):
        assert (
            read_record_outcomes(
                content[n : n + size] for n in range(0, len(content), size)
            )
            == expected
        )


def test_corrupt_gzip_member_does_not_affect_other_records():
    payload = random.Random(0).randbytes(50_000)
    first, middle, last = (
        gzip.compress(response(record_id, payload))
        for record_id in ("one", "lost", "two")
    )
    for corrupt in (
        middle[:15],
        middle[:40_000],
        middle[:-8] + bytes(8),
        middle[:999] + b"?" + middle[1000:],
    ):
        outcomes = read_record_outcomes(
            decompress_chunks(first + corrupt + last + bytes(9))
        )
        assert [
            outcome
            for _, outcome in outcomes
            if outcome not in ("truncated", "bad_record")
        ] == [
            "one",
            "two",
        ]
        assert len(outcomes) > 2


def test_reads_unbounded_stream_lazily():
    assert len(list(islice(read_records(repeat(LOST_RECORD)), 1_000))) == 1_000


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    bodies = [
        b"",
        b"a\r\n",
        b"\r\n\r\r\n\r\n",
        LOST_RECORD,
        random.Random(0).randbytes(200_000),
    ]
    for last in range(len(bodies)):
        records = [
            response(f"r{last}.{n}", body) for n, body in enumerate(bodies[: last + 1])
        ]
        (tmp_path / f"{last}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    (tmp_path / "damaged.warc.gz").write_bytes(
        gzip.compress(LOST_RECORD[:-30] + LOST_RECORD + LOST_RECORD[:-6])
    )
    (tmp_path / "plain.warc").write_bytes(LOST_RECORD)
    whole_file_df = build_derivatives(
        spark.read.format("binaryFile").load(str(tmp_path))
    )
    with configured(
        spark, {**SMALL_BATCH_SETTINGS, "spark.sql.files.maxPartitionNum": "2"}
    ):
        streamed_rows = to_multiset(
            derive_records(read_responses(spark, str(tmp_path)))
        )
    assert streamed_rows == to_multiset(whole_file_df)
    assert streamed_rows.total() == 2 * 17 + 2


def test_writes_gzipped_derivatives_from_gzipped_archive(spark, tmp_path):
    members = [
        gzip.compress(response(f"r{n}", f"<p>page {n}".encode())) for n in range(3)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    derived_df = build_derivatives(
        spark.read.format("binaryFile").load(f"{tmp_path}/*.gz")
    )
    write_derivatives(derived_df, f"{tmp_path}/out")
    for record_type in ("metadata", "conversion"):
        (output_file,) = tmp_path.glob(f"out/record_type={record_type}/*.gz")
        records = list(parse_warc_strict(gzip.decompress(output_file.read_bytes())))
        assert sorted(headers["WARC-Refers-To"] for headers, _ in records) == [
            "r0",
            "r1",
            "r2",
        ]


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(None, response("r", b"a"))] * 2 + [("null", None), ("empty", b"")]
    edge_case_df = spark.createDataFrame(rows, "path string, content binary")
    edge_case_df = with_conflicting_columns(edge_case_df, "text record offset")
    derived_df = build_derivatives(edge_case_df)
    assert sorted(to_multiset(derived_df).values()) == [2, 2]
    assert get_texts_by_record_id(derived_df) == {"r": "a"}
    assert build_derivatives(make_archives_df(spark)).isEmpty()
