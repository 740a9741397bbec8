"""Passage deduplication using a sparse word-level suffix array.

A *window* is a sequence of ``min_words`` words. Each window selects one of the suffixes that start in it:
the one whose first ``prefix_words`` words have the smallest hash (its minimiser). Selection depends only on
content, so equal windows select matching suffixes, and nearby windows usually select the same one.
Only the selected suffixes are kept, about one in eighteen.

Spark partitions the suffixes by prefix. Each task sorts them, compares adjacent suffixes, and extends each
match to the right and to the left until it covers a window.

Suffixes with a skewed prefix (too frequent for one task) are first sorted globally in each direction
to prune windows that extend beyond the longest match with an adjacent suffix. The rest are salted into
several buckets (``lanes``), and the first occurrences from each bucket are deduplicated in a final merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.tables import KEY_TYPE, document_key, unpack_row_keys, text_bytes
from airledger.llm.tasks import (
    Batches,
    map_values,
    slice_by_bytes,
    materialize,
    rebatch_by_key,
)

# A suffix starts at word ``position``. The windows that select it start ``min_left`` to ``max_left``
# words earlier. ``leftward`` and ``rightward`` hold their word hashes, each starting from ``position``.
# A row also represents the identical suffixes immediately after it, which extend ``run`` words further.
_SUFFIX_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "in_lane": pa.bool_(),
        "position": pa.int32(),
        "min_left": pa.int32(),
        "max_left": pa.int32(),
        "run": pa.int32(),
        "leftward": pa.binary(),
        "rightward": pa.binary(),
    }
)

# Words ``start`` to ``stop`` are a confirmed duplicate, or only a candidate if the ``finalist`` hash is set.
_MATCH_SCHEMA = f"key {KEY_TYPE}, start int, stop int, finalist binary"

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_REMOVAL_ARROW_TYPE = pa.struct(
    {"text": pa.binary(), "removed_words": pa.int64(), "removed_spans": _SPANS_TYPE}
)
_REMOVAL_SCHEMA = "text binary, removed_words bigint, removed_spans array<struct<start: bigint, stop: bigint>>"

# A hash join avoids sorting the texts but cannot spill. Use it up to this many shared suffixes per partition.
MAX_HASHED_SUFFIXES = 1_000_000

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LOW_32_BITS_MASK = np.uint64(0xFFFF_FFFF)


class SuffixSelection(NamedTuple):
    """The selected suffixes of one text, with the first and last window that selects each."""

    prefix: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


@dataclass(frozen=True)
class Minimisers:
    """Settings for minimiser-based suffix selection. ``prefix_words`` affects only performance."""

    min_words: int = 50
    prefix_words: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.prefix_words <= self.min_words:
            raise ValueError("prefix_words must lie between 1 and min_words")

    @property
    def choices(self) -> int:
        """The number of candidate suffixes per window."""
        return self.min_words - self.prefix_words + 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [
                xxhash.xxh64_intdigest(b"", seed) | 1
                for seed in range(self.prefix_words)
            ],
            np.uint64,
        )

    def select(self, word_hashes: np.ndarray) -> SuffixSelection:
        """Select the suffix with the smallest prefix hash in each window, taking the leftmost on ties."""
        if len(word_hashes) < self.min_words:
            return SuffixSelection(*np.empty((4, 0), np.int64))
        prefix_hashes = np.correlate(word_hashes, self._multipliers)
        # Pack positions into the low bits so the sliding minimum also gives the argmin.
        minima = prefix_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        min_positions = (minima & _LOW_32_BITS_MASK).view(np.int64)
        bounds = np.flatnonzero(
            np.concatenate(([True], min_positions[1:] != min_positions[:-1], [True]))
        )
        position = min_positions[bounds[:-1]]
        return SuffixSelection(
            prefix_hashes[position].view(np.int64),
            position,
            bounds[:-1],
            bounds[1:] - 1,
        )


def remove_repeated_passages(
    docs_df: DataFrame, minimisers: Minimisers = Minimisers(), bucket_size: int = 1024
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Words
    are compared by 64-bit hash, ignoring the whitespace between them. Whitespace following a removed
    passage is removed too.

    Every row is returned with all its columns, the updated ``text``, and two added columns that overwrite any
    of the same name: ``removed_words``, and ``removed_spans`` in code points of the original text. Null
    and short texts are unchanged, and an exact duplicate loses all its words. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one document
    and get the same result. Long texts are not truncated, and empty input produces empty output.
    ``bucket_size`` limits how many suffixes with the same prefix a single task compares.
    """
    passthrough = struct("*").withField("text", lit(""))
    keyed_df = docs_df.select(
        document_key().alias("key"),
        col("text").cast("binary").alias("text"),
        passthrough.alias("rest"),
    )
    selected_df, shared_prefixes_df = _select_suffixes(docs_df, minimisers, bucket_size)
    num_shared_suffixes, max_salt_buckets = shared_prefixes_df.agg(
        F.sum("count"), F.max("lanes")
    ).first()
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_strategy = (
        "shuffle_hash"
        if (num_shared_suffixes or 0) <= num_partitions * MAX_HASHED_SUFFIXES
        else "merge"
    )

    def with_context(candidates_df: DataFrame) -> DataFrame:
        sorted_candidates = sort_array(collect_set(array("index", "lanes")))
        per_document_df = candidates_df.groupBy("key").agg(
            flatten(sorted_candidates).alias("chosen")
        )
        # Every join keeps all columns of ``keyed_df`` so that they reuse a single shuffle of the texts.
        joined_df = keyed_df.join(per_document_df.hint(join_strategy), "key")
        schema = from_arrow_schema(_SUFFIX_SCHEMA).add(candidates_df.schema["key"])
        return joined_df.mapInArrow(
            partial(_explode_suffixes, minimisers=minimisers), schema
        )

    suffixes_df = with_context(
        selected_df.join(shared_prefixes_df.where("lanes = 1"), "prefix")
    )
    if (max_salt_buckets or 1) > 1:
        skewed_df = with_context(
            selected_df.join(shared_prefixes_df.where("lanes > 1"), "prefix")
        )
        suffixes_df = suffixes_df.unionByName(
            _prune_unique_windows(skewed_df, minimisers.min_words)
        )
    partitioned_df = suffixes_df.repartition("bucket").sortWithinPartitions("bucket")
    duplicates_df = _merge_salted_matches(
        partitioned_df.mapInArrow(
            partial(_find_duplicate_windows, minimisers=minimisers), _MATCH_SCHEMA
        )
    )
    ranges_df = duplicates_df.groupBy("key").agg(
        collect_list(array("start", "stop")).alias("ranges")
    )

    removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    annotated_df = keyed_df.join(ranges_df.hint(join_strategy), "key", "left")
    deduplicated_df = annotated_df.mapInArrow(
        _remove_spans, StructType([*removal_schema, keyed_df.schema["rest"]])
    )
    row = col("rest").withField("text", col("text").cast("string"))
    row = row.withField("removed_words", col("removed_words")).withField(
        "removed_spans", col("removed_spans")
    )
    return deduplicated_df.select(row.alias("row")).select("row.*")


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _select_suffixes(
    docs_df: DataFrame, minimisers: Minimisers, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each selected suffix's ``prefix``, and the shared prefixes with their salt bucket counts (``lanes``).

    Most suffixes have a unique prefix and cannot match another, so only their hashes are ever shuffled.
    """
    prefixes = map_values(
        text_bytes(),
        lambda text: minimisers.select(_hash_words(text)).prefix,
        "array<bigint>",
    )
    per_document_df = materialize(
        docs_df.select(document_key().alias("key"), prefixes.alias("prefixes")),
        "suffix-prefixes",
    )
    selected_df = per_document_df.select(
        "key", posexplode("prefixes").alias("index", "prefix")
    )
    shared_prefixes_df = selected_df.groupBy("prefix").count().where("count > 1")
    # Materialize first: joining directly on the aggregation would prevent Spark from splitting a skewed prefix.
    return selected_df, materialize(
        shared_prefixes_df.withColumn("lanes", ceil(col("count") / bucket_size)),
        "prefixes",
    )


def _explode_suffixes(batches: Batches, minimisers: Minimisers) -> Batches:
    """Explode documents into their selected suffixes, skipping duplicate rows."""
    seen_keys = set()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            docs, doc_indices, suffixes = batch[row_slice], [], []
            for row, key in enumerate(
                zip(*(field.tolist() for field in unpack_row_keys(docs["key"])))
            ):
                if key not in seen_keys:
                    seen_keys.add(key)
                    selected = docs["chosen"][row].values.to_numpy().reshape(-1, 2)
                    suffixes.append(
                        _extract_suffixes(
                            docs["text"][row].as_py(),
                            *selected.T,
                            hash(key),
                            minimisers,
                        )
                    )
                    doc_indices += [row] * len(suffixes[-1][0])
            if doc_indices:
                columns = [np.concatenate(column) for column in zip(*suffixes)]
                yield pa.record_batch(columns, schema=_SUFFIX_SCHEMA).append_column(
                    "key", docs["key"].take(doc_indices)
                )


def _extract_suffixes(
    text: bytes,
    indices: np.ndarray,
    num_salt_buckets: np.ndarray,
    salt: int,
    minimisers: Minimisers,
) -> tuple:
    word_hashes = _hash_words(text)
    prefix, position, first_window, last_window = (
        values[indices] for values in minimisers.select(word_hashes)
    )
    left_context = [
        word_hashes[start : offset + 1][::-1].tobytes()
        for start, offset in zip(first_window, position)
    ]
    right_context = [
        word_hashes[offset:stop].tobytes()
        for offset, stop in zip(position, last_window + minimisers.min_words)
    ]
    contexts = np.array([left_context, right_context], object)

    # Periodic text selects an identical suffix in every period. All but the first are duplicates, so collapse them into the second.
    equals_previous = (np.diff(indices) == 1) & (
        contexts[:, 1:] == contexts[:, :-1]
    ).all(axis=0)
    retained_rows = np.setdiff1d(
        np.arange(len(indices)),
        np.flatnonzero(equals_previous[1:] & equals_previous[:-1]) + 2,
        assume_unique=True,
    )
    run_length = np.zeros_like(position)
    run_length[retained_rows] = (
        position[np.append(retained_rows[1:], len(indices)) - 1]
        - position[retained_rows]
    )

    bucket = prefix ^ ((salt % num_salt_buckets + indices) % num_salt_buckets)
    columns = (
        bucket,
        num_salt_buckets > 1,
        position,
        position - last_window,
        position - first_window,
        run_length,
        *contexts,
    )
    return tuple(column[retained_rows] for column in columns)


def _prune_unique_windows(suffixes_df: DataFrame, window_size: int) -> DataFrame:
    """Restrict each suffix to windows that could match an adjacent suffix, checking each direction separately."""

    def with_longest_match(df: DataFrame, context_column: str) -> DataFrame:
        def append_match_lengths(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                # Rows at a batch boundary may have a neighbour in another batch, so assume a full match.
                lcp = np.pad(
                    _compute_adjacent_lcp(
                        _to_padded_matrix(batch[context_column], window_size)
                    ),
                    1,
                    constant_values=window_size,
                )
                yield batch.append_column(
                    "match", pa.array(np.maximum(lcp[:-1], lcp[1:]), pa.int32())
                )

        schema = StructType([*df.schema]).add("match", "integer")
        return df.orderBy(context_column, "bucket").mapInArrow(
            append_match_lengths, schema
        )

    for context_column, bound_column, bound_expr in (
        ("rightward", "min_left", greatest("min_left", window_size - col("match"))),
        ("leftward", "max_left", least("max_left", col("match") - 1)),
    ):
        narrowed_df = with_longest_match(suffixes_df, context_column).withColumn(
            bound_column, bound_expr
        )
        suffixes_df = narrowed_df.where("min_left <= max_left").drop("match")
    return suffixes_df


def _find_duplicate_windows(batches: Batches, minimisers: Minimisers) -> Batches:
    """Find duplicate windows within each bucket, and candidates to deduplicate across salt buckets."""
    window_size = minimisers.min_words
    max_offset = minimisers.choices - 1
    offsets = np.arange(max_offset + 1)
    for suffixes in rebatch_by_key(batches, "bucket"):
        suffixes = _sort_and_deduplicate_suffixes(suffixes)
        position, min_left, max_left = (
            suffixes[name].to_numpy() for name in ("position", "min_left", "max_left")
        )
        end = position + window_size + suffixes["run"].to_numpy()
        left_context = _to_padded_matrix(suffixes["leftward"], max_offset + 1)
        right_context = _to_padded_matrix(suffixes["rightward"], window_size)
        window_mask = (offsets >= min_left[:, None]) & (offsets <= max_left[:, None])
        is_first = _find_first_occurrences(right_context, left_context, window_mask)

        # All of a suffix's windows overlap, so its duplicate windows form a single range.
        is_duplicate = window_mask & ~is_first
        rows = np.flatnonzero(is_duplicate.any(axis=1))
        start = position[rows] - (max_offset - is_duplicate[rows, ::-1].argmax(axis=1))
        stop = end[rows] - is_duplicate[rows].argmax(axis=1)
        yield _build_match_batch(
            suffixes["key"].take(rows), start, stop, [None] * len(rows)
        )

        rows, left_offsets = np.nonzero(
            is_first & suffixes["in_lane"].to_numpy(zero_copy_only=False)[:, None]
        )
        word_hashes = np.hstack([left_context[:, :0:-1], right_context])
        candidate_hashes = [
            xxhash.xxh3_128_digest(word_hashes[row, offset : offset + window_size])
            for row, offset in zip(rows, max_offset - left_offsets)
        ]
        yield _build_match_batch(
            suffixes["key"].take(rows),
            position[rows] - left_offsets,
            end[rows] - left_offsets,
            candidate_hashes,
        )


def _sort_and_deduplicate_suffixes(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Sort and deduplicate by key and position, since duplicate rows can reach a bucket from several tasks."""
    sort_keys = np.array(
        [*unpack_row_keys(suffixes["key"]), suffixes["position"].to_numpy()]
    )
    order = np.lexsort(sort_keys[::-1])
    return suffixes.take(
        order[np.concatenate(([True], np.diff(sort_keys[:, order]).any(axis=0)))]
    )


def _find_first_occurrences(
    right_context: np.ndarray, left_context: np.ndarray, window_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows in ``window_mask[suffix, offset]`` that do not occur in an earlier row.

    Two such windows are equal if their suffixes match for ``offset`` words to the left and the rest to the
    right. In sorted order, the suffixes that match that far in one direction are contiguous.
    """
    right_rank, right_lcp = _compute_ranks_and_lcp(right_context)
    left_rank, left_lcp = _compute_ranks_and_lcp(left_context)
    is_first = np.zeros_like(window_mask)
    for offset in range(window_mask.shape[1]):
        rows = np.flatnonzero(window_mask[:, offset])
        right_group = np.cumsum(right_lcp < right_context.shape[1] - offset)[
            right_rank[rows]
        ]
        left_group = np.cumsum(left_lcp <= offset)[left_rank[rows]]
        _, first_indices = np.unique(
            right_group * len(window_mask) + left_group, return_index=True
        )
        is_first[rows[first_indices], offset] = True
    return is_first


def _compute_ranks_and_lcp(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and, for each rank, its common prefix length with the previous one."""
    order = np.ascontiguousarray(words).view(f"V{words[0].nbytes}").ravel().argsort()
    return order.argsort(), np.concatenate(([0], _compute_adjacent_lcp(words[order])))


def _compute_adjacent_lcp(words: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each row and the next."""
    return np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)


def _to_padded_matrix(contexts: pa.BinaryArray, width: int) -> np.ndarray:
    """Convert packed word hashes to a zero-padded matrix."""
    return (
        np.array(contexts.to_pylist(), f"S{8 * width}")
        .view(np.uint64)
        .reshape(-1, width)
    )


def _build_match_batch(
    keys: pa.Array,
    start: np.ndarray,
    stop: np.ndarray,
    candidate_hashes: list[bytes | None],
) -> pa.RecordBatch:
    columns = [
        keys,
        pa.array(start, pa.int32()),
        pa.array(stop, pa.int32()),
        pa.array(candidate_hashes, pa.binary()),
    ]
    return pa.record_batch(columns, names=["key", "start", "stop", "finalist"])


def _merge_salted_matches(matches_df: DataFrame) -> DataFrame:
    """Return confirmed duplicates, plus all but the earliest of equal candidates (at most one per salt bucket)."""
    is_confirmed = col("finalist").isNull()
    window_spec = Window.partitionBy(
        "finalist", when(is_confirmed, col("key"))
    ).orderBy("key", "start")
    return matches_df.withColumn("place", row_number().over(window_spec)).where(
        is_confirmed | (col("place") > 1)
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            docs = batch[row_slice]
            results = pa.array(
                map(
                    _remove_text_spans,
                    docs["text"].to_pylist(),
                    docs["ranges"].to_pylist(),
                ),
                _REMOVAL_ARROW_TYPE,
            )
            yield pa.RecordBatch.from_struct_array(results).append_column(
                "rest", docs["rest"]
            )


def _remove_text_spans(
    text: bytes | None, ranges: list[list[int]] | None
) -> tuple[bytes | None, int, list[tuple[int, int]]]:
    """Remove word ranges and return the remaining text, removed word count and removed spans in code points."""
    if not ranges:
        return text, 0, []
    merged_ranges = []
    for start, stop in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], stop)
        else:
            merged_ranges.append([start, stop])

    data = np.frombuffer(text, np.uint8)
    word_starts = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False))[::2]
    byte_spans = np.append(word_starts, len(text))[merged_ranges]
    bounds = [0, *byte_spans.ravel(), len(text)]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    code_point_spans = byte_spans - np.searchsorted(continuation_bytes, byte_spans)
    return (
        remaining_text,
        sum(stop - start for start, stop in merged_ranges),
        list(map(tuple, code_point_spans.tolist())),
    )
