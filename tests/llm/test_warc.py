"""Tests for WARC response derivatives and file I/O. All pages, headers and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import sys
import tracemalloc
import zlib
from contextlib import suppress
from http.client import HTTPException, HTTPResponse
from unittest.mock import Mock

import pytest
import zstandard

from airledger.llm.warc import Message, read_records, write_records
from airledger.llm.warc_derivatives import build_derivatives
from airledger.llm.web_pages import parse_page
from tests.compare import physical_plan
from tests.llm.corpus import generate_text, with_conflicting_columns


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, headers="Content-Type: text/html", kind="response", digest=None):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{len(block)}>\r\n"
        "WARC-Date: 2026-05-16T10:00:00Z\r\nWARC-Target-URI: https://example.org/é\r\n"
        f"WARC-Payload-Digest: {digest or sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def make_records_df(spark, records):
    return spark.createDataFrame(list(enumerate(records)), "number int, record binary")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>one <b>t</b>wo<p>three<br>four &amp;lt; &copy;",
            "one two\nthree\nfour &lt; ©",
        ),
        (
            '<script>t = "</p><p>no";</SCRIPT><style>p{}</style><!-- <p>no --><title>no</title>yes',
            "yes",
        ),
        ("<a title='a > b' href=x>link</a>  1 < 2\n and 3 > 2", "link 1 < 2 and 3 > 2"),
        ("<!DOCTYPE html>text<div class='cut off", "text"),
        ("text<!-- never closed <p>no", "text"),
        ("<a " * 50_000, ""),
        (
            "<svg><title/><style id='a' /></svg><p>body text</p><script src=a/>no</script>",
            "body text",
        ),
    ],
    ids=range(7),
)
def test_extracts_visible_text(html, text):
    assert parse_page(html).text == text


def test_collapses_all_whitespace_and_breaks_lines_only_at_tags():
    for space in (
        *filter(str.isspace, map(chr, range(sys.maxunicode + 1))),
        "&#10;",
        "&NewLine;",
        "&nbsp;",
    ):
        html = (
            "<title>_a_b_</title><P>_one_two_</P>_<p>three__four<B>_</B>_five".replace(
                "_", space
            )
        )
        assert parse_page(html) == ("one two\nthree four five", "a b", ())


def test_parsing_normalized_text_has_low_peak_memory():
    text = generate_text(1, 100_000)
    html = f"<p>{text}</p>"
    tracemalloc.start()
    try:
        page = parse_page(html)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert page.text == text and peak < 5 * sys.getsizeof(text)


def test_header_lookup_is_case_insensitive_and_returns_first_value():
    message = Message.parse(
        b"HTTP/1.1 200 OK\nVary: a,\r\n\tb\r\nVARY: c\r\nAge: 1\r\n\nbody\r\n\r\n"
    )
    assert message.by_name() == {"vary": "a, b", "age": "1"}
    assert (message.get("vArY"), message.get("Date", "none"), message.body) == (
        "a, b",
        "none",
        b"body\r\n\r\n",
    )


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    body = "<title>A &amp; B</title><p>Grüße <a HREF='/x?a=1&amp;b=2'>here</a><img src=i.png>".encode()
    headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n Path=/"
    )
    derived_df = build_derivatives(make_records_df(spark, [response(body, headers)]))
    metadata, conversion = (Message.parse(row.record) for row in derived_df.collect())
    source = Message.parse(response(body, headers))

    for record, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert {
            "WARC-Type": warc_type,
            "WARC-Refers-To": source.get("WARC-Record-ID"),
            "WARC-Date": "2026-05-16T10:00:00Z",
            "WARC-Target-URI": "https://example.org/é",
            "WARC-Source-Payload-Digest": sha1(body),
            "WARC-Block-Digest": sha1(record.body),
            "Content-Length": str(len(record.body)),
        }.items() <= dict(record.fields).items()
    assert (
        conversion.get("WARC-Concurrent-To")
        == metadata.get("WARC-Record-ID")
        != conversion.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == "Grüße here"
    assert json.loads(metadata.body) == {
        "warc_headers": list(map(list, source.fields)),
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a=1"],
            ["Set-Cookie", "b=2; Path=/"],
        ],
        "payload_digest": sha1(body),
        "payload_length": len(body),
        "title": "A & B",
        "links": [["a", "/x?a=1&b=2"], ["img", "i.png"]],
    }
    assert (
        "Exchange" not in physical_plan(derived_df)
        and physical_plan(derived_df).count(") ArrowEvalPython") == 1
    )


def test_handles_encodings_edge_cases_and_corrupt_records(spark):
    gzipped = gzip.compress(b"<p>zipped")
    long_text = generate_text(1, 200_000)
    chunked = (
        b"5\r\n"
        + gzipped[:5]
        + b"\r\n%x;x=y\r\n" % len(gzipped[5:])
        + gzipped[5:]
        + b"\r\n0\r\n\r\n"
    )
    cases = [
        (
            response(chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
            "zipped",
        ),
        (
            response(b"caf\xe9 <b>", "Content-Type: text/plain; charset=ISO-8859-1"),
            "café <b>",
        ),
        (
            response(
                b"<meta charset='cp1251'>\xe4\xe0",
                "Content-Type: text/html; charset=none",
            ),
            "да",
        ),
        (response(b""), ""),
        (response(b""), ""),
        (response(long_text.encode()), long_text),
        (response(b"tampered \xff", digest=sha1(b"original")), "tampered �"),
        (response(b"\x89PNG", "Content-Type: image/png"), None),
        (response(b"not zipped", "Content-Encoding: gzip"), None),
        (response(gzip.compress(bytes(1001)), "Content-Encoding: gzip"), None),
        (response(b"cut off")[:-2], None),
        (None, None),
        (response(b"", kind="request"), None),
    ]
    source_df = with_conflicting_columns(
        make_records_df(spark, [record for record, _ in cases])
    )
    rows = build_derivatives(source_df, "number", max_page_bytes=1000).collect()
    texts = {
        row.number: Message.parse(row.record).body.decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    assert [texts.get(i) for i in range(len(cases))] == [text for _, text in cases]
    assert [row.number for row in rows if row.warc_type == "metadata"] == list(
        range(10)
    )
    assert [row.number for row in rows if row.problem] == [8, 9, 10, 11]
    assert {row.number for row in rows if row.source_intact is False} == {6}
    assert [row.record for row in rows if row.number == 3] == [
        row.record for row in rows if row.number == 4
    ]
    assert build_derivatives(source_df.limit(0)).count() == 0


def test_records_round_trip_through_files(spark, tmp_path):
    nested_record = response(
        b"a page that quotes\r\n\r\n" + response(b"a record") + b"\r\n\r\n"
    )
    records = [
        response(b"one"),
        nested_record,
        response(bytes(range(256))),
        response(b""),
        nested_record,
    ]
    write_records(
        make_records_df(spark, [*records, None]).coalesce(2), str(tmp_path / "out")
    )
    (tmp_path / "out" / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    )
    (tmp_path / "out" / "plain.warc").write_bytes(
        b"".join(r + b"\r\n\r\n" for r in records)
    )
    assert sorted(
        row.record for row in read_records(spark, str(tmp_path / "out")).collect()
    ) == sorted(records * 3)


def test_short_lived_files_preserve_records_with_lower_compression(spark, tmp_path):
    records = [response(generate_text(seed, 900).encode()) for seed in range(40)]
    sizes = {}
    source_df = make_records_df(spark, records).coalesce(1)
    for name in ("before", "short", "after"):
        write_records(source_df, str(tmp_path / name), short_lived=name == "short")
        (file,) = (tmp_path / name).glob("*.gz")
        assert gzip.decompress(file.read_bytes()) == b"".join(
            record + b"\r\n\r\n" for record in records
        )
        sizes[name] = file.stat().st_size
    assert sizes["before"] == sizes["after"] < sizes["short"] < 1.3 * sizes["before"]
    assert [
        row.record for row in read_records(spark, str(tmp_path / "short")).collect()
    ] == records


@pytest.mark.parametrize("split_bytes", [997, 4096, 1 << 27])
def test_embedded_records_remain_in_payload_at_any_split_size(
    spark, tmp_path, split_bytes
):
    records = [
        response(
            generate_text(n, 90).encode()
            + b"\r\n\r\n"
            + response(b"quoted %d" % n) * (n % 3)
        )
        for n in range(100)
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in records)
    )
    (tmp_path / "empty.warc").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert [
        row.record for row in read_records(session, str(tmp_path)).collect()
    ] == records
    assert read_records(session, str(tmp_path / "empty.warc")).collect() == []


def test_chunked_decoding_matches_stdlib_or_reports_error(spark):
    def read_body_with_stdlib(record):
        http_response = HTTPResponse(
            Mock(makefile=lambda mode: io.BytesIO(record.partition(b"\r\n\r\n")[2]))
        )
        http_response.begin()
        with suppress(HTTPException):
            return http_response.read()

    valid_body = b"3\r\none\r\nA;x=y\r\n two three\r\n0\r\n\r\n"
    bodies = [
        valid_body,
        *(valid_body[:stop] for stop in range(1, len(valid_body) - 4)),
        valid_body.replace(b"A", b"?"),
        b"x" + valid_body,
    ]
    records = [
        response(body, "Content-Type: text/plain\r\nTransfer-Encoding: chunked")
        for body in bodies
    ]
    rows = build_derivatives(make_records_df(spark, records), "number").collect()
    texts = {
        row.number: Message.parse(row.record).body
        for row in rows
        if row.warc_type == "conversion"
    }
    assert [texts.get(i) for i in range(len(records))] == list(
        map(read_body_with_stdlib, records)
    )
    assert [row.number for row in rows if row.problem] == list(range(1, len(records)))


def test_decodes_large_page_with_late_charset_when_size_limit_is_disabled(spark):
    page = b"<!--" + bytes(5_000_000) + b"--><meta charset=cp1251>\xe4\xe0"
    source_df = make_records_df(
        spark, [response(gzip.compress(page), "Content-Encoding: gzip")]
    )
    _, conversion = build_derivatives(source_df, max_page_bytes=None).collect()
    assert Message.parse(conversion.record).body.decode() == "да"


def test_invalid_content_length_does_not_affect_other_records(spark, tmp_path):
    def make_record(content_length):
        return (
            b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: "
            + content_length
            + b"\r\n\r\nshort"
        )

    nested_record = response(b"a page that quotes\r\n\r\n" + response(b"a record"))
    records = [
        response(bytes(400))[:-300],
        response(b"one"),
        nested_record,
        make_record(b"9" * 5000),
        response(b"two"),
    ]
    records += [
        make_record(b"2"),
        make_record(b"100000"),
        nested_record,
        response(b"last"),
    ]
    for name in ("first.warc", "second.warc"):
        (tmp_path / name).write_bytes(
            b"".join(record + b"\r\n\r\n" for record in records)
        )
    assert sorted(
        row.record for row in read_records(spark, str(tmp_path)).collect()
    ) == sorted(records * 2)


def test_fully_decompresses_payload_or_reports_error(spark):
    first_body = b"<p>one"
    second_body = b"<p>two"
    oversized_body = bytes(1001)
    cases = [
        ("gzip", gzip.compress(first_body) + gzip.compress(second_body), "one\ntwo"),
        ("gzip", gzip.compress(first_body) + b"\r\n", "one"),
        ("deflate", zlib.compress(first_body), "one"),
        ("deflate", zlib.compress(first_body, wbits=-15), "one"),
        (
            "zstd",
            zstandard.compress(first_body) + zstandard.compress(second_body),
            "one\ntwo",
        ),
        ("deflate, gzip", gzip.compress(zlib.compress(first_body)), "one"),
        ("gzip", b"", ""),
        ("gzip", gzip.compress(generate_text(1, 90).encode())[:-30], None),
        ("zstd", zstandard.compress(generate_text(1, 90).encode())[:-30], None),
        ("zstd", zstandard.compress(oversized_body), None),
        ("zstd", b"not compressed", None),
    ]
    headers = "Content-Type: text/html\r\nContent-Encoding: "
    source_df = make_records_df(
        spark, [response(body, headers + encoding) for encoding, body, _ in cases]
    )
    rows = build_derivatives(source_df, "number", max_page_bytes=1000).collect()
    texts = {
        row.number: Message.parse(row.record).body.decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    assert [texts.get(i) for i in range(len(cases))] == [text for *_, text in cases]
    assert {row.number for row in rows if row.problem} == set(range(len(cases))) - set(
        texts
    )


def test_output_columns_override_passthrough_columns_with_same_name(spark):
    source_df = with_conflicting_columns(
        make_records_df(spark, [response(b"one")])
    ).withColumnRenamed("key", "Problem")
    derived_df = build_derivatives(source_df, "a.b", "Problem", "record")
    assert derived_df.columns == ["a.b", *build_derivatives(source_df).columns]
    assert [(row["a.b"], row.problem) for row in derived_df.collect()] == [
        ("extra", None)
    ] * 2
