"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC responses."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer

from airledger.llm.tasks import map_values
from airledger.llm.warc import Message, digest, verify_digest
from airledger.llm.web_pages import ParsedPage, parse_page

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_META_CHARSET_PATTERN = re.compile(rb"<meta\s[^<>]*?charset[^<>]*", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*|\r)?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_JSON_ENCODER = json.JSONEncoder(check_circular=False)

# A small input chunk limits decompressed output to about 32 MB between size checks.
_DECOMPRESS_CHUNK_BYTES = 1024

_DERIVED_RECORDS_TYPE = """array<struct<
    warc_type: string, record_id: string, refers_to: string, target_uri: string, block_digest: string,
    source_digest: string, source_intact: boolean, problem: string, record: binary
>>"""


class _DerivedRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_digest: str | None = None
    source_intact: bool | None = None
    problem: str | None = None
    record: bytes | None = None


class _SourceMetadata(NamedTuple):
    """Source response metadata shared by all of its derived records."""

    record_id: str
    date: str | None
    target_uri: str | None
    digest: str
    intact: bool | None
    problem: str | None


def build_derivatives(
    records: DataFrame, *passthrough_cols: str, max_page_bytes: int | None = 1 << 28
) -> DataFrame:
    """Build a ``metadata`` record for each response in the ``record`` column, plus a ``conversion`` for text payloads.

    Both reference the response and keep its target URI, date and payload digest. The conversion links
    to the metadata record through ``WARC-Concurrent-To``. The metadata is JSON containing all WARC and
    HTTP headers, the title and the links. Record IDs are deterministic, so reruns and duplicate rows
    produce identical records. ``passthrough_cols`` are preserved unless they collide with an output
    column; all other input columns are dropped. No shuffle is required.

    ``source_intact`` indicates whether the response's declared digests match, and is null if it has none.
    An empty page produces an empty conversion. Supports gzip, deflate and Zstandard payloads. A payload
    that cannot be fully decoded, or that decompresses to more than ``max_page_bytes``, produces only a
    metadata record with ``problem`` set. The limit guards against decompression bombs; pass ``None`` to
    disable it. A null or corrupt record produces one row with only ``problem`` set. Other record types
    and empty input produce no rows.
    """
    derived = map_values(
        col("record").cast("binary"),
        lambda data: _derive_records(data, max_page_bytes),
        _DERIVED_RECORDS_TYPE,
    )
    quoted_cols = [
        f"`{name.replace('`', '``')}`"
        for name in passthrough_cols
        if name.lower() not in _DerivedRecord._fields
    ]
    # Use inline_outer: Spark adds a filter before a plain inline, which would derive every record twice.
    exploded_df = records.select(*quoted_cols, derived.alias("_derived")).select(
        *quoted_cols, inline_outer("_derived")
    )
    return exploded_df.filter("warc_type IS NOT NULL OR problem IS NOT NULL")


def _derive_records(
    data: bytes | None, max_page_bytes: int | None
) -> list[_DerivedRecord]:
    source = Message.parse(data or b"")
    warc_headers = source.by_name()
    if not source.first_line.startswith("WARC/") or not warc_headers.get(
        "warc-record-id"
    ):
        return [_DerivedRecord(problem="not a WARC record")]
    if warc_headers.get("content-length", "?").lstrip("0") != str(
        len(source.body)
    ).lstrip("0"):
        return [_DerivedRecord(problem="the block is not of its declared length")]
    if warc_headers.get("warc-type", "").lower() != "response":
        return []

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    http_headers = response.by_name()
    content_type = (http_headers if is_http else warc_headers).get("content-type", "")
    try:
        page, problem = (
            _parse_page(response.body, http_headers, content_type, max_page_bytes),
            None,
        )
    except (ValueError, zlib.error, zstandard.ZstdError) as error:
        page, problem = None, f"unreadable payload: {error}"

    declared_digest = warc_headers.get("warc-payload-digest")
    digest_checks = {
        verify_digest(declared_digest, response.body),
        verify_digest(warc_headers.get("warc-block-digest"), source.body),
    }
    source_meta = _SourceMetadata(
        record_id=warc_headers["warc-record-id"],
        date=warc_headers.get("warc-date"),
        target_uri=warc_headers.get("warc-target-uri"),
        digest=declared_digest or digest(response.body),
        intact=None if digest_checks == {None} else False not in digest_checks,
        problem=problem,
    )
    summary = {
        "warc_headers": source.fields,
        "http_status": response.first_line,
        "http_headers": response.fields,
        "payload_digest": source_meta.digest,
        "payload_length": len(response.body),
        "title": page and page.title,
        "links": page and page.links,
    }
    metadata = _build_record(
        source_meta, "metadata", "application/json", _JSON_ENCODER.encode(summary)
    )
    if page is None:
        return [metadata]
    concurrent_header = ("WARC-Concurrent-To", metadata.record_id)
    return [
        metadata,
        _build_record(
            source_meta,
            "conversion",
            "text/plain; charset=utf-8",
            page.text,
            concurrent_header,
        ),
    ]


def _build_record(
    source_meta: _SourceMetadata,
    warc_type: str,
    content_type: str,
    text: str,
    *extra_headers: tuple[str, str],
) -> _DerivedRecord:
    refers_to, date, target_uri, source_digest, intact, problem = source_meta
    block = text.encode(errors="replace")
    block_digest = digest(block)
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {warc_type} {block_digest}').urn}>"
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", refers_to),
        *extra_headers,
        ("WARC-Source-Payload-Digest", source_digest),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    record = bytes(
        Message("WARC/1.1", [field for field in fields if field[1] is not None], block)
    )
    return _DerivedRecord(
        warc_type,
        record_id,
        refers_to,
        target_uri,
        block_digest,
        source_digest,
        intact,
        problem,
        record,
    )


def _parse_page(
    body: bytes, http_headers: dict[str, str], content_type: str, max_bytes: int | None
) -> ParsedPage | None:
    """Parse an HTML or plain-text payload. Without a content type, treat it as HTML if it starts with a tag."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None
    payload = _decode_payload(body, http_headers, max_bytes)
    if media_type == "text/plain":
        return ParsedPage(_decoded(payload, _iter_declared_charsets(content_type)))
    if not media_type and not payload.lstrip().startswith(b"<"):
        return None
    return parse_page(_decoded(payload, _iter_declared_charsets(content_type, payload)))


def _decode_payload(
    body: bytes, http_headers: dict[str, str], max_bytes: int | None
) -> bytes:
    """Decode the body's transfer and content encodings."""
    if "chunked" in http_headers.get("transfer-encoding", "").lower() and body:
        body = _dechunk_body(body)

    for encoding in reversed(
        http_headers.get("content-encoding", "").lower().replace(",", " ").split()
    ):
        if body and encoding != "identity":
            body = _decompress_body(body, encoding, max_bytes)
    return body


def _dechunk_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers store the body dechunked but keep the header, so a body that starts with markup or
    the gzip magic bytes is returned unchanged.
    """
    if body.lstrip().startswith((b"<", b"\x1f\x8b")):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (length := int(size_match[1], 16)):
            return b"".join(chunks)
        if length > len(body) or not (
            end_match := _CHUNK_END_PATTERN.match(body, size_match.end() + length)
        ):
            break
        chunks.append(body[size_match.end() : end_match.start()])
        offset = end_match.end()
    raise ValueError("a chunk is cut off or has a bad size")


def _decompress_body(body: bytes, encoding: str, max_bytes: int | None) -> bytes:
    """Decompress and concatenate all members of a compressed body, ignoring trailing bytes."""
    decompressed = bytearray()
    magic = body[:2]
    offset = 0
    while body.startswith(magic, offset):
        decompressor = _create_decompressor(encoding, magic)
        while not decompressor.eof:
            if not (chunk := body[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
                raise ValueError("the compressed data is cut off")
            decompressed += decompressor.decompress(chunk)
            offset += len(chunk)
            if max_bytes is not None and len(decompressed) > max_bytes:
                raise ValueError(f"over {max_bytes} bytes")
        offset -= len(decompressor.unused_data)
    return bytes(decompressed)


def _create_decompressor(encoding: str, magic: bytes):
    """Create a decompressor. Servers mislabel gzip, zlib and raw deflate, so those are detected by magic bytes."""
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown encoding {encoding}")
    has_header = magic == b"\x1f\x8b" or (
        magic[0] & 0x0F == zlib.DEFLATED and int.from_bytes(magic) % 31 == 0
    )
    return zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header or encoding != "deflate" else -zlib.MAX_WBITS
    )


def _iter_declared_charsets(content_type: str, html: bytes = b"") -> Iterator[str]:
    """Yield charsets from the Content-Type header, then from a lazy scan of the page's meta tags."""
    yield from _CHARSET_PATTERN.findall(content_type)
    for element in _META_CHARSET_PATTERN.finditer(html):
        yield from _CHARSET_PATTERN.findall(element[0].decode("latin-1"))


def _decoded(payload: bytes, charsets: Iterator[str]) -> str:
    """Decode the payload with the first supported charset, falling back to UTF-8."""
    for charset in charsets:
        try:
            return payload.decode(charset, errors="replace").removeprefix(
                "\N{BYTE ORDER MARK}"
            )
        except (LookupError, UnicodeError):
            continue
    return payload.decode("utf-8-sig", errors="replace")
