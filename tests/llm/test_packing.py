"""Tests that sequence packing preserves token IDs exactly and keeps padding low."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import queries
from airledger.llm.packing import (
    assemble_sequences,
    balanced_partition,
    pack_windows,
    pack_documents,
)
from airledger.llm.tables import DOCUMENTS
from airledger.llm.tokens import Vocabulary, serialize_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], vocabulary.path))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def validate_and_measure_padding(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the padding ratio."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert min(lengths) > 0 and sum(lengths) <= capacity
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(sequences))


def test_differencing_balances_better_than_greedy_partitioning():
    assert [load for load, _ in balanced_partition([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [load for load, _ in balanced_partition([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


@given(st.lists(st.integers(1, 100), min_size=1, max_size=60), st.integers(1, 12))
def test_differencing_assigns_items_once_and_bounds_imbalance_by_largest_item(
    lengths, num_bins
):
    loads, bins = zip(*balanced_partition(lengths, num_bins))
    assert sorted(sum(bins, ())) == list(range(len(lengths)))
    assert list(loads) == [sum(lengths[index] for index in indices) for indices in bins]
    assert len(loads) == min(num_bins, len(lengths)) and max(loads) - min(loads) <= max(
        lengths
    )


def reference_differencing(lengths, num_bins):
    """Return the bin loads from naive Karmarkar-Karp differencing, storing every partial partition in full."""
    partitions = [
        (index, [length] + [0] * (num_bins - 1)) for index, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        (index, first), (_, second), *rest = sorted(
            partitions, key=lambda entry: (entry[1][-1] - entry[1][0], entry[0])
        )
        partitions = [
            *rest,
            (index, sorted(map(sum, zip(first, second[::-1])), reverse=True)),
        ]
    return [load for load in partitions[0][1] if load]


@given(st.lists(st.integers(1, 99), min_size=1, max_size=40), st.integers(2, 12))
def test_differencing_and_window_count_match_reference(lengths, num_bins):
    assert [
        load for load, _ in balanced_partition(lengths, num_bins)
    ] == reference_differencing(lengths, num_bins)
    min_windows = next(
        count
        for count in range(1, 41)
        if reference_differencing(lengths, count)[0] <= 100
    )
    assert len(pack_windows(lengths, 100)) == min_windows


def test_window_count_increases_on_overflow_for_small_inputs():
    assert sorted(pack_windows([6, 10, 6, 6], 10)) == [(0,), (1,), (2,), (3,)]


def test_wordwise_tokenization_matches_reference(spark):
    small_cache_vocab = Vocabulary(
        queries.VOCABULARY.path, end_id=2, wordwise=True, remembered_words=20
    )
    encode = small_cache_vocab.encoder(spark)
    reference_encode = make_reference_encoder(small_cache_vocab)
    parts = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\xa0",
            "'s",
            "Σ",
            "İ",
            "\u030c",
            "<|endoftext|>",
            "It",
            "J",
            "1",
            ",",
        ]
    )
    latin = st.text(st.characters(max_codepoint=255), max_size=4)

    @settings(deadline=None, max_examples=500)
    @given(st.lists(parts | latin | st.text(max_size=4)).map("".join))
    @example(
        " ".join(
            f"A{chr(first)}{chr(second)}"
            for first in range(256)
            for second in range(32, 256, 3)
        )
    )
    def check(text):
        assert encode(pa.array([text.encode()])) == [
            serialize_token_ids(reference_encode(text))
        ]

    check()


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_dir):
    encode = make_reference_encoder(queries.VOCABULARY)
    ids = {
        doc.doc_id: encode(doc.text)
        for doc in DOCUMENTS.read_from(spark, sample_dir).collect()
    }
    pieces = sorted(queries.packed_pieces(spark, sample_dir).collect())
    doc_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            serialize_token_ids(
                ids[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert validate_and_measure_padding(pieces, 4096) < 0.025


def test_splits_documents_just_over_half_capacity_to_reduce_padding(spark):
    docs = documents(spark, [(doc_id, "a " * 33) for doc_id in range(400)])
    assert (
        validate_and_measure_padding(
            pack_documents(docs, queries.VOCABULARY, 64).collect(), 64
        )
        < 0.025
    )
    assert pack_documents(docs, queries.VOCABULARY, 64, max_padding=1).count() == 400


@pytest.mark.parametrize(
    "vocabulary", [queries.VOCABULARY, Vocabulary("byte_bpe_50k.json", end_id=50256)]
)
def test_edge_case_rows_round_trip_through_assembled_sequences(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, generate_text(1, 30))] * 40,
        (None, generate_text(2, 9)),
        (11, generate_text(3, 50_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs, vocabulary, capacity=200, group_size=300)
    pieces = packed_df.collect()
    validate_and_measure_padding(pieces, 200)
    assert sort_rows(pieces) == sort_rows(
        pack_documents(docs, vocabulary, capacity=200, group_size=300).collect()
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 200, pad_id=7).collect()
    }
    for row in sequences.values():
        assert row.ids[4 * row.length :] == serialize_token_ids(
            [7] * (0 if row.length.bit_count() == 1 else 200 - row.length)
        )
    actual = Counter(
        (
            piece.doc_id,
            piece.start + i,
            bytes(sequences[piece.sequence_id].ids[4 * (piece.offset + i) :][:4]),
        )
        for piece in pieces
        for i in range(piece.length)
    )
    encode = make_reference_encoder(vocabulary)
    expected = (
        (doc_id, i, serialize_token_ids([token]))
        for doc_id, text in rows
        for i, token in enumerate(encode(text))
    )
    assert actual == Counter(expected)


def test_empty_input_returns_no_sequences(spark):
    pieces = pack_documents(documents(spark, []), queries.VOCABULARY)
    assert pieces.count() == assemble_sequences(pieces).count() == 0
