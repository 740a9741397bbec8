"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Edge cases for text processing. Only ASCII whitespace separates words, so the last text has three words.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É é 漢字 🙂 é",
    "a\x00b\xa0c d\x1fe \x85",
)

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "key node root row rest group size rate copies kept score ids start block fingerprint quality".split()


def generate_text(seed: int, words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], "doc_id bigint, text string, source string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*_INTERNAL_COLUMN_NAMES, "a.b")}
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in the connected component of each node from 0 to ``num_nodes - 1``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(component) for component in components]


def _word(word_id: int) -> str:
    syllables = "ta ne ri so lu ka me di po an er is".split()
    quotient, digit = divmod(word_id, len(syllables))
    return (_word(quotient) if quotient else "") + syllables[digit]
