"""Document packing into training sequences using Karmarkar-Karp multiway differencing.

Documents are tokenized and split into pieces no longer than one sequence. The pieces are hash-partitioned into
groups of bounded size, which also shuffles the corpus, and each group is packed independently.
"""

from __future__ import annotations

import bisect
import heapq
import math
import random
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.tables import text_bytes
from airledger.llm.tasks import Batches, slice_by_bytes
from airledger.llm.tokens import ID_BYTES, Encode, Vocabulary, serialize_token_ids

# Bytes of text to tokenize at once. Larger batches have a higher proportion of repeated words.
_TOKENIZE_BATCH_BYTES = 4 << 20

# Maximum number of groups packed by one task, regardless of corpus size.
_GROUPS_PER_TASK = 4

# For a small fraction f, pieces no longer than f * capacity should hold this factor * f**2 of the tokens.
_SHORT_PIECE_DIVISOR = 4

_LENGTH_KEY = attrgetter("length")
_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "doc_tokens": pa.int64(),
    "ids": pa.binary(),
}
_SHUFFLE_SCHEMA = pa.schema({"ticket": pa.int64(), **_PIECE_FIELDS})
_PACKED_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_PIECE_FIELDS,
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, max_length: int) -> list[_Piece]:
        return self.split(*range(max_length, self.length, max_length))

    def split(self, *offsets: int) -> list[_Piece]:
        return [
            self._replace(
                start=self.start + start,
                ids=self.ids[start * ID_BYTES : stop * ID_BYTES],
            )
            for start, stop in pairwise((0, *offsets, self.length))
        ]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    max_padding: float = 0.02,
    group_size: int = 2048,
) -> DataFrame:
    """Pack all tokens of every row into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``sequence_id``, ``offset`` within that sequence, ``length``, ``doc_id``,
    ``start`` offset within the document's ``doc_tokens`` tokens, and token ``ids``. Sequence ids are
    unique but not consecutive. Each group holds up to roughly ``group_size`` pieces.

    Long texts are split into full sequences plus a remainder. If a group has too few short pieces to reduce
    padding to roughly ``max_padding``, its longest pieces are split before packing; a value of 1 disables this.

    A null or empty text produces one piece containing only the end token. Rows with null or duplicate ids are
    packed in full like any other row. Pieces of equal length are ordered by content hash, so the output is
    deterministic. Extra columns are ignored, and empty input produces no rows.
    """
    if min(capacity, group_size) < 1 or max_padding < 0:
        raise ValueError(
            "capacity and group_size must be positive, and max_padding not negative"
        )
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )
    # Token count rarely exceeds byte count, so this bounds the number of pieces without tokenizing twice.
    (max_pieces,) = texts_df.agg(F.sum(floor(F.length("text") / capacity) + 1)).first()
    num_groups = math.ceil((max_pieces or 1) / group_size)

    tokenize = partial(
        _tokenize, encode=vocabulary.encoder(docs.sparkSession), capacity=capacity
    )
    pieces_df = texts_df.mapInArrow(
        tokenize, from_arrow_schema(_SHUFFLE_SCHEMA)
    ).withColumn("group", col("ticket") % num_groups)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by("ticket").select(list(_PIECE_FIELDS))
        pieces = _split_longest_pieces(
            list(map(_Piece, *sorted_group.to_pydict().values())), capacity, max_padding
        )
        windows = (
            [pieces[index] for index in window]
            for window in pack_windows(list(map(_LENGTH_KEY, pieces)), capacity)
        )
        rows = [
            (window_index * num_groups + key[0].as_py(), offset, piece.length, *piece)
            for window_index, window in enumerate(windows)
            for piece, offset in zip(
                window, accumulate((piece.length for piece in window), initial=0)
            )
        ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_PACKED_SCHEMA)))

    num_tasks = max(
        min(num_groups, docs.sparkSession.sparkContext.defaultParallelism),
        math.ceil(num_groups / _GROUPS_PER_TASK),
    )
    partitioned_df = pieces_df.withColumn(
        "task", (col("group") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned_df.groupBy("group", "task").applyInArrow(
        pack_group, from_arrow_schema(_PACKED_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, unpadded ``length``, and piece ``offsets``.

    Each sequence is padded to ``capacity`` unless its length is a power of two. Empty input produces no rows.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        (padded_length(col("length"), capacity) * ID_BYTES).cast("int"),
        lit(serialize_token_ids([pad_id])),
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def padded_length(length: Column, capacity: int) -> Column:
    """Return the length of a sequence in tokens, including padding."""
    return when(bit_count(length) == 1, length).otherwise(capacity)


def balanced_partition(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most ``num_bins`` balanced bins, returned as ``(load, indices)`` by descending load.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged, pairing the
    fullest bins of one with the emptiest of the other, until one remains. Empty bins are implicit.
    """
    heap = [
        (-length, index, [(length, (index,))]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_split, right_split = num_bins - len(right), num_bins - len(left)
        paired = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left[left_split:], reversed(right[right_split:]))
        ]
        merged = sorted(
            left[:left_split] + right[:right_split] + paired,
            key=itemgetter(0),
            reverse=True,
        )
        imbalance = merged[0][0] - (merged[-1][0] if len(merged) == num_bins else 0)
        heapq.heappush(heap, (-imbalance, index, merged))
    return heap[0][2] if heap else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Return the item indices for each window, raising the window count from its lower bound until none overflows."""
    full_windows = [
        (index,) for index, length in enumerate(lengths) if length == capacity
    ]
    remaining_indices = [
        index for index, length in enumerate(lengths) if length < capacity
    ]
    remaining_lengths = [lengths[index] for index in remaining_indices]
    num_windows = math.ceil(sum(remaining_lengths) / capacity)
    while (windows := balanced_partition(remaining_lengths, num_windows)) and windows[
        0
    ][0] > capacity:
        num_windows += 1
    return full_windows + [
        tuple(remaining_indices[member] for member in sorted(members))
        for _, members in windows
    ]


def _split_longest_pieces(
    pieces: list[_Piece], capacity: int, max_padding: float
) -> list[_Piece]:
    """Split the longest pieces at random offsets until there are enough short pieces to balance the windows.

    Differencing balances the windows when a few pieces are short and the rest vary in length, so most corpora
    need no splits. For each threshold (1/2, 1/4, ... of the capacity, down to ``max_padding``), pieces up to that
    length must hold a minimum share of the tokens, which decreases with the threshold.
    """
    full_pieces = [piece for piece in pieces if piece.length == capacity]
    remaining_pieces = sorted(
        (piece for piece in pieces if piece.length < capacity), key=_LENGTH_KEY
    )
    total_tokens = sum(map(_LENGTH_KEY, remaining_pieces))
    rng = random.Random(0)
    fraction = 1 / 2
    while fraction > max_padding and (threshold := fraction * capacity) >= 1:
        min_short_tokens = (total_tokens - capacity) * min(
            fraction, _SHORT_PIECE_DIVISOR * fraction**2
        )
        short_tokens = sum(
            piece.length for piece in remaining_pieces if piece.length <= threshold
        )
        while short_tokens < min_short_tokens:
            longest = remaining_pieces.pop()
            for part in longest.split(rng.randrange(1, longest.length)):
                bisect.insort(remaining_pieces, part, key=_LENGTH_KEY)
                short_tokens += part.length * (part.length <= threshold)
        fraction /= 2
    return full_pieces + remaining_pieces


def _tokenize(batches: Batches, encode: Encode, capacity: int) -> Batches:
    """Tokenize texts and split them into pieces, each with a pseudo-random shuffle key (``ticket``).

    The key is salted with the piece's occurrence count, so duplicate rows get different keys. The keys a
    task generates do not depend on row order, so task retries are safe.
    """
    occurrences = Counter()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _TOKENIZE_BATCH_BYTES):
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(),
                encode(batch["text"][row_slice].cast(pa.binary())),
            ):
                for piece in _Piece(doc_id, 0, len(ids) // ID_BYTES, ids).cut(capacity):
                    content_hash = xxhash.xxh3_64_digest(
                        repr(piece[:-1]).encode() + piece.ids
                    )
                    occurrences[content_hash] += 1
                    rows.append(
                        (
                            xxhash.xxh3_64_intdigest(
                                content_hash, occurrences[content_hash]
                            )
                            >> 1,
                            *piece,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SHUFFLE_SCHEMA))
            )
