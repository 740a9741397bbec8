"""Tests for source mixing: hand-computed targets and sampling accuracy."""

import struct
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from airledger.llm import queries, queries_sql
from airledger.llm.mixing import plan_mix
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    sizes = {"Z": 10, "a": 100, "é": 400, "🙂": 490, None: 1000}
    docs = documents(
        spark,
        [
            (doc_id, generate_text(0, size), source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    rates = plan_mix(docs, (5, 2, 1), total_ratio=1.5, max_rate=2).rates.collect()
    assert {row.source: (row.weight, row.target) for row in rates} == {
        "Z": (5, 20),
        "a": (2, 200),
        "é": (1, 600),
        "🙂": (5, 980),
        None: (2, 1200),
    }


def test_copy_count_is_floor_or_ceil_of_rate_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, "word " * (1 + doc_id % 9), "ab"[doc_id % 2])
            for doc_id in range(1800)
        ],
    )
    mix = plan_mix(docs, {"a": 9, "b": 1}, total_ratio=1.25)
    copies = Counter(row.doc_id for row in mix.documents().collect())
    assert {copies[doc_id] for doc_id in range(0, 1800, 2)} == {2, 3}
    assert {copies[doc_id] for doc_id in range(1, 1800, 2)} == {0, 1}
    assert sum(copies[doc_id] for doc_id in range(1, 1800, 2)) == pytest.approx(
        900 * 0.25, rel=0.1
    )

    repartitioned_rows = (
        plan_mix(docs.repartition(7), {"a": 9, "b": 1}, total_ratio=1.25)
        .decisions()
        .collect()
    )
    assert {
        row.doc_id: row.copies for row in repartitioned_rows if row.copies
    } == copies


def test_sample_mix_matches_sql_and_approximates_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir)
    assert_matches_sql(
        mix.select("doc_id", "size", "source_size", "target"),
        queries_sql.SOURCE_TARGETS,
        sample_dir,
    )
    assert mix.filter("taken > 2 * size").count() == 0
    for _, target, sampled_size in (
        mix.groupBy("source", "target").agg(F.sum("taken")).collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.1)


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (None, "a b"),
        (8, generate_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, "", "blank"), (10, "a b", "unnamed")])
    )
    mix = plan_mix(docs, {"web": 1, "blank": 1}, total_ratio=9, max_rate=2)
    sizes = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 5),
        (6, 3),
        (8, 200_000),
        (9, 0),
        (10, 2),
        *[(None, 2)] * 2,
    ]
    assert sort_rows(mix.decisions().select("doc_id", "size").collect()) == sort_rows(
        sizes
    )
    assert mix.documents().columns == docs.columns
    assert sort_rows(mix.documents().select("doc_id", "text").collect()) == sort_rows(
        rows * 2
    )


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(documents(spark, []), (1, 2)).documents().count() == 0


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), (1, -2))


def test_copy_counts_match_reference_sampling(spark):
    def chained_hash(*values: int | str) -> int:
        parts = (
            value.encode() if isinstance(value, str) else struct.pack("<Q", value)
            for value in values
        )
        return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)

    rows = [(i, generate_text(i, 5 + i % 40), "ab"[i % 3 > 0]) for i in range(300)]
    sizes, weights = Counter(), {"a": 3, "b": 1}
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = Counter()
    for doc_id, text, source in rows:
        base_copies, fraction = divmod(
            sizes.total() * weights[source] / 4 / sizes[source], 1
        )
        expected[doc_id] = int(base_copies) + (
            chained_hash(7, doc_id, chained_hash(text)) / 2**64 < fraction
        )
    mixed_df = plan_mix(documents(spark, rows), weights, seeds=[7]).documents()
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
