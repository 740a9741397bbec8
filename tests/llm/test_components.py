"""Test single-task and distributed connected components, and the shared task helpers."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from airledger.llm.components import EDGE_SCHEMA, find_connected_components, union_sets
from airledger.llm.tasks import slice_by_bytes, sample_by_hash, rebatch_by_key
from tests.llm.corpus import reference_connected_components


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_sets_uses_smallest_member_as_root(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert union_sets(
        np.arange(30), left, right
    ).tolist() == reference_connected_components(30, edges)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_finds_roots_for_chain_star_and_duplicate_edges(spark, links_per_task):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    edges_df = spark.createDataFrame(
        [((src, 5), (dst, 5)) for src, dst in edges], EDGE_SCHEMA
    )
    result = sorted(
        (row.node.id, row.root.id)
        for row in find_connected_components(edges_df, links_per_task).collect()
    )
    assert result == [
        (node, root)
        for node, root in enumerate(reference_connected_components(200, edges))
        if node != root
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_connected_components(spark.createDataFrame([], EDGE_SCHEMA)).count() == 0
    )


@pytest.mark.parametrize("most", [50, 5000])
def test_sample_by_hash_returns_smallest_hashes(spark, most):
    hashes_df = spark.range(1000).select(xxhash64("id").alias("mark"))
    assert (
        sample_by_hash(hashes_df, col("mark"), most).collect()
        == sorted(hashes_df.collect())[:most]
    )


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2, 2], [2, 3])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2, 2],
        [3],
    ]


def test_slices_cover_all_values():
    assert list(slice_by_bytes(pa.array([b"a", bytes(3 << 20), None, b"b"]))) == [
        slice(0, 2),
        slice(2, 4),
    ]
