"""Text tokenization, with token ids stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4

# ASCII and Latin-1 letters. Normalization only lowercases them.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTERS_ONLY_PATTERN = f"^[{_LETTERS}]+$"

_TEXT_BATCH_SIZE = 128

Encode = Callable[[pa.BinaryArray], list[bytes]]


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file for the ``tokenizers`` library, and its end-of-document token id.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable, if it
    is set. The file is needed only on the driver.

    Set ``wordwise`` for a byte-level BPE with an end-of-word suffix that drops whitespace, lowercases and
    splits letters from other characters. It produces the same ids several times faster, because each
    worker caches the ids of up to ``remembered_words`` words.
    """

    path: str
    end_id: int
    wordwise: bool = False
    remembered_words: int = 600_000

    def encoder(self, spark: SparkSession) -> Encode:
        """Return a function that tokenizes UTF-8 texts on executors. It adds only ``end_id`` and never truncates."""
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), self.path).read_text(
            encoding="utf-8"
        )
        # Each Python worker keeps its own copy of a broadcast across tasks, so the encoder can be cached in it.
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})
        end_token = serialize_token_ids([self.end_id])

        def encode(texts: pa.BinaryArray) -> list[bytes]:
            state = broadcast_state.value
            if "encoder" not in state:
                text_encoder = _TextEncoder(state["definition"])
                state["encoder"] = (
                    _WordEncoder(text_encoder, self.remembered_words)
                    if self.wordwise
                    else text_encoder
                )
            return [ids + end_token for ids in state["encoder"].encode(texts)]

        return encode


class _TextEncoder:
    """Encodes full texts directly with the tokenizer."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for batch in batched(_as_bytes(texts), _TEXT_BATCH_SIZE):
            decoded = [text.decode(errors="replace") for text in batch]
            for encoding in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield serialize_token_ids(encoding.ids)


class _WordEncoder:
    """Encodes texts by tokenizing each distinct word once and concatenating the cached ids.

    Alphabetic words are cached in lowercase, separately from any trailing punctuation.
    """

    def __init__(self, text_encoder: _TextEncoder, max_cache_size: int) -> None:
        self._whole = text_encoder
        self._most_words = max_cache_size
        self._known: dict[bytes, bytes] = {}
        model = text_encoder.tokenizer.model
        self._merges_only = Tokenizer(model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merges_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocab = text_encoder.tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[list(vocab.values())] = [
            token.endswith(model.end_of_word_suffix) for token in vocab
        ]

    def encode(self, texts: pa.BinaryArray) -> Sequence[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().dictionary_encode()

        stripped_words = pc.ascii_rtrim(words.dictionary, string.punctuation)
        is_alphabetic = pc.match_substring_regex(stripped_words, _LETTERS_ONLY_PATTERN)
        normalized_words = pc.utf8_lower(pc.if_else(is_alphabetic, stripped_words, ""))
        remainders = pc.if_else(
            is_alphabetic, pc.ascii_ltrim(words.dictionary, _LETTERS), words.dictionary
        )

        ids = pc.binary_join_element_wise(
            self._look_up(normalized_words), self._look_up(remainders), b""
        )
        return _as_bytes(
            pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)),
                b"",
            )
        )

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        dictionary_encoded = words.dictionary_encode()
        cached_ids = pa.array(
            list(map(self._known.get, _as_bytes(dictionary_encoded.dictionary))),
            pa.binary(),
        )
        cache_misses = dictionary_encoded.dictionary.filter(cached_ids.is_null())
        is_alphabetic = pc.match_substring_regex(cache_misses, _LETTERS_ONLY_PATTERN)
        alphabetic_words = cache_misses.filter(is_alphabetic)
        other_words = cache_misses.filter(pc.invert(is_alphabetic))
        new_entries = dict(
            zip(
                _as_bytes(alphabetic_words),
                self._merge_letters(alphabetic_words),
                strict=True,
            )
        )
        new_entries.update(zip(_as_bytes(other_words), self._whole.encode(other_words)))
        # Frequent words appear early, so a full cache needs no eviction.
        if len(self._known) + len(new_entries) <= self._most_words:
            self._known.update(new_entries)
        new_ids = pa.array(
            list(map(new_entries.get, _as_bytes(cache_misses))), pa.binary()
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).take(
            dictionary_encoded.indices
        )

    def _merge_letters(self, words: pa.StringArray) -> Iterator[bytes]:
        """Yield the token ids of lowercase alphabetic words, which need no normalization or splitting."""
        for batch in batched(_as_bytes(words), _TEXT_BATCH_SIZE):
            ids = self._merges_only.encode_batch_fast(
                [b" ".join(batch).decode()], add_special_tokens=False
            )[0].ids
            packed_ids, end_offsets = (
                serialize_token_ids(ids),
                (np.flatnonzero(self._ends_word[ids]) + 1) * ID_BYTES,
            )
            yield from (
                packed_ids[start:stop]
                for start, stop in pairwise([0, *end_offsets.tolist()])
            )


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
