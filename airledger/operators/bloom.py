"""A DataFrame-backed Bloom filter for pre-filtering a large table before a shuffle join.

The filter has one row per 512-bit block, stored as eight 64-bit words. Each key hashes to one block
and sets one bit in each of its words. Building the filter takes a single ``bit_or`` aggregation and
probing it takes a single broadcast join, both of which run in generated code. It uses 1.5 bytes per
key, compared with roughly 40 bytes per key to broadcast the key hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 12

# Caps the broadcast bit array at 64 MB, regardless of the number of keys.
MAX_BLOCKS = 1 << 20

# Number of keys above which the false positive rate increases.
CAPACITY = MAX_BLOCKS * _BLOCK_BITS // BITS_PER_KEY

# One single-bit mask per word, each derived from six bits of the key's second hash.
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_bloom_hash, {6 * word_index}) & 63))"
    for word_index in range(_WORDS_PER_BLOCK)
]


def bloom_semi_join(
    df: DataFrame, members: DataFrame, key: Column, expected: int
) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` appears in ``members``, plus a few false positives.

    ``expected`` is the approximate number of members and is used to size the filter.
    ``df`` is not shuffled and no rows are duplicated. Rows with the same key are all kept or all dropped.
    """
    return _join_bloom_filter(df, members, key, expected, "left_semi")


def bloom_anti_join(
    df: DataFrame, members: DataFrame, key: Column, expected: int
) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` filters out, without shuffling ``df``."""
    return _join_bloom_filter(df, members, key, expected, "left_anti")


def _join_bloom_filter(
    df: DataFrame, members: DataFrame, key: Column, expected: int, how: str
) -> DataFrame:
    num_blocks = min(
        max(math.ceil(expected * BITS_PER_KEY / _BLOCK_BITS), 1), MAX_BLOCKS
    )
    hash_columns = {
        "_bloom_block": pmod(xxhash64(key), lit(num_blocks)),
        "_bloom_hash": xxhash64(lit(1), key),
    }
    word_aggs = (
        expr(f"bit_or({mask}) AS _bloom_{word_index}")
        for word_index, mask in enumerate(_BIT_MASK_EXPRS)
    )
    bloom_df = (
        members.withColumns(hash_columns)
        .groupBy("_bloom_block")
        .agg(*word_aggs)
        .withColumnRenamed("_bloom_block", "_bloom_at")
    )
    all_bits_set = " AND ".join(
        f"_bloom_{word_index} & {mask} != 0"
        for word_index, mask in enumerate(_BIT_MASK_EXPRS)
    )
    join_condition = expr(f"_bloom_block = _bloom_at AND {all_bits_set}")
    return (
        df.withColumns(hash_columns)
        .join(broadcast(bloom_df), join_condition, how)
        .drop(*hash_columns)
    )
