"""Test the subspace join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from airledger.llm import queries, queries_sql
from airledger.llm.embedding_dedup import SubspaceJoin, find_embedding_components
from airledger.llm.tables import EMBEDDINGS
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    sort_rows,
    reference_connected_components,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("dims", "join"),
    [
        (64, SubspaceJoin()),
        (20, SubspaceJoin(cell_size=20, tile_size=40)),
        (5, SubspaceJoin(0.97, 2, 1, 60)),
    ],
)
def test_clusters_near_threshold_match_brute_force(spark, dims, join):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(60, dims))[np.minimum(rng.integers(90, size=500), 59)]
    vectors = (
        (centroids + rng.normal(0, 0.28, centroids.shape))
        * rng.uniform(0.1, 9, (500, 1))
    ).astype(np.float32)
    vectors[::7] = vectors[3]
    labels = rng.integers(2, size=500)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= join.threshold)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    roots = reference_connected_components(500, np.argwhere(adjacency).tolist())
    expected = [
        (vector_id, adjacency[vector_id].sum(), root, root == vector_id)
        for vector_id, root in enumerate(roots)
    ]

    embeddings_df = spark.createDataFrame(
        zip(range(500), vectors.tolist(), labels.tolist()), EMBEDDINGS.schema
    )
    assert sorted(find_embedding_components(embeddings_df, join).collect()) == expected


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_components(spark, sample_dir),
        queries_sql.EMBEDDING_COMPONENTS,
        sample_dir,
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vector_id, vector, 0) for vector_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    expected = [(vector_id, 0, vector_id, True) for vector_id, *_ in rows]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e30, 2e30], 0),
        (None, [1e-30, 2e-30], 0),
    ]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    rows += [(31, [-1.0, 0.0], 0), (None, [0.0, -1.0], 0)]
    expected += [(31, 0, 31, True), (None, 0, None, False)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS.schema)
    )
    assert sort_rows(find_embedding_components(embeddings_df).collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(EMBEDDINGS.empty(spark)).count() == 0
