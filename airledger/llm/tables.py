"""Corpus table schemas and the derived columns shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, struct, xxhash64

from airledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    costly_to_parse=True,
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
PAGES = Table(
    "pages",
    {"page_id": "bigint", "url": "string", "html": "string"},
    costly_to_parse=True,
)
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# Words are delimited by ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_LONG = 2**63 - 1
KEY_TYPE = "struct<id: bigint, variant: bigint>"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key that identifies and orders rows, even with duplicate or null ids.

    The key consists of the id (nulls last) and a content hash.
    """
    non_null_id = coalesce(col(id_column).cast("bigint"), lit(MAX_LONG))
    return struct(non_null_id.alias("id"), xxhash64(*content_columns).alias("variant"))


def document_key() -> Column:
    """Return the :func:`row_key` of a document."""
    return row_key("doc_id", "text")


def unpack_row_keys(keys: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Split row keys into arrays of ids and variants (content hashes)."""
    ids, variants = keys.flatten()
    return ids.to_numpy(), variants.to_numpy()


def aggregate_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Return the mean ``quality`` per non-null ``doc_id``, ignoring labels other than 0 and 1."""
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(avg("quality").alias("quality"))
