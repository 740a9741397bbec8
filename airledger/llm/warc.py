"""Read and write WARC (ISO 28500) records and files using Spark's text data source.

A record is represented as raw bytes: the version line, header and content block, without trailing blank lines.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, tee
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from airledger.llm.tasks import Batches, slice_by_bytes

_END_OF_RECORD = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length[ \t]*:\s*0*([0-9]{1,18})[ \t\r]*\n", re.IGNORECASE
)


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, preserving field order, case and duplicates. Without a blank line, the body is empty."""
        header, body, *_ = *_BLANK_LINE_PATTERN.split(data, maxsplit=1), b""
        text = header.decode(errors="replace")
        first_line, *lines = (
            _HEADER_FOLD_PATTERN.sub(" ", text)
            if "\n " in text or "\n\t" in text
            else text
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in [line.partition(":") for line in lines]
        ]
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of the header field ``name`` (case-insensitive), or ``default``."""
        return self.by_name().get(name.lower(), default)

    def __bytes__(self) -> bytes:
        lines = [
            self.first_line,
            *[f"{name}: {value}" for name, value in self.fields],
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def digest(data: bytes) -> str:
    """Return the digest in the ``sha1:<base32>`` format commonly used in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a labelled Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file`` and ``record`` columns. Empty files produce no rows.

    Records are framed by ``Content-Length``, so a block containing an embedded record stays intact. This
    requires reading each file sequentially in one task: gzipped files in the task that scans them,
    and other files after a shuffle has restored the order of their splits.

    A record with an incorrect length is returned up to the apparent start of the next, for the caller to
    validate. Other records are unaffected, but detecting the mismatch buffers its declared length in memory.
    """
    lines_df = spark.read.text(path, lineSep=_END_OF_RECORD + _VERSION_PREFIX)
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    columns = col("_metadata.file_path").alias("file"), col("value").cast(
        "binary"
    ).alias("data")
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    uncompressed_df = (
        lines_df.filter(~is_gzipped)
        .select(*columns, sort_key)
        .repartition("file")
        .sortWithinPartitions("file", "place")
    )
    fragments_df = (
        lines_df.filter(is_gzipped)
        .select(*columns)
        .union(uncompressed_df.drop("place"))
    )
    return fragments_df.mapInArrow(_reassemble_records, "file string, record binary")


def write_records(
    records_df: DataFrame, path: str, *, short_lived: bool = False
) -> None:
    """Write non-null ``record`` values to a new directory of gzipped WARC files, one per partition.

    Compression dominates the cost. ``short_lived`` selects the fastest gzip level, producing slightly larger files.
    """
    text_df = records_df.filter("record IS NOT NULL").select(
        col("record").cast("string")
    )
    writer = (
        text_df.write.option("zlib.compress.level", "BEST_SPEED")
        if short_lived
        else text_df.write
    )
    writer.text(path, compression="gzip", lineSep=_END_OF_RECORD)


def _reassemble_records(batches: Batches, batch_bytes: int = 8 << 20) -> Batches:
    prefix = _VERSION_PREFIX.encode()
    chunks = (
        batch[row_slice].to_pydict()
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    )
    lines = (line for chunk in chunks for line in zip(chunk["file"], chunk["data"]))
    rows, size = [], 0
    for file, file_lines in groupby(lines, itemgetter(0)):
        for record in _merge_fragments(
            prefix * bool(index) + data for index, (_, data) in enumerate(file_lines)
        ):
            rows.append({"file": file, "record": record})
            if (size := size + len(record)) >= batch_bytes:
                yield pa.RecordBatch.from_pylist(rows)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _merge_fragments(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Rejoin fragments split inside a content block when they add up to exactly its declared length."""
    terminator = _END_OF_RECORD.encode()
    fragments = filter(None, fragments)
    while first_fragment := next(fragments, None):
        fragments, lookahead = tee(fragments)
        parts = [first_fragment]
        missing_bytes = _count_missing_bytes(first_fragment)
        while missing_bytes > 0 and (next_fragment := next(lookahead, None)):
            parts.append(next_fragment)
            missing_bytes -= len(terminator) + len(next_fragment)
        # The last fragment of a file still includes the record terminator.
        if missing_bytes == -len(terminator) and parts[-1].endswith(terminator):
            parts[-1], missing_bytes = parts[-1].removesuffix(terminator), 0
        if missing_bytes:
            yield first_fragment.removesuffix(terminator)
        else:
            fragments = lookahead
            yield terminator.join(parts)


def _count_missing_bytes(data: bytes) -> int:
    blank_line = _BLANK_LINE_PATTERN.search(data)
    body_start = blank_line.end() if blank_line else len(data)
    length_match = _CONTENT_LENGTH_PATTERN.search(data, 0, body_start)
    return int(length_match[1]) - (len(data) - body_start) if length_match else 0
