"""Connected components of a graph whose nodes are row keys."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from airledger.llm.tables import KEY_TYPE, unpack_row_keys
from airledger.llm.tasks import Batches, materialize

EDGE_SCHEMA = f"node {KEY_TYPE}, root {KEY_TYPE}"


def find_connected_components(
    links: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` holds undirected, possibly duplicate edges in the same two columns. Roots have no output row.

    Each iteration repartitions the edges by node, contracts each partition into star graphs, and points
    every node at its grandparent (pointer jumping). The edge count never grows, a node has at most one
    parent per task, and path lengths halve. Each task receives at most about ``edges_per_task`` edges.
    """
    links = materialize(links.select("node", "root"), "links")
    edge_count = links.count()
    while edge_count > edges_per_task:
        partitioned = links.mapInArrow(_contract_batches, EDGE_SCHEMA).repartition(
            math.ceil(edge_count / edges_per_task), "node"
        )
        star_edges = materialize(
            partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA), "links"
        )
        if _are_stars_disjoint(star_edges):
            return star_edges
        edge_count = star_edges.count()
        parents = star_edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        links = star_edges.join(parents, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )
    return materialize(
        links.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA), "links"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets containing each ``left[i]`` and ``right[i]``. ``roots`` maps each item to its set's smallest item."""
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: pa.StructArray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root."""
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "node": nodes.take(non_root_indices),
            "root": nodes.take(roots[non_root_indices]),
        }
    )


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([links["node"], links["root"]])
    keys = np.column_stack(unpack_row_keys(endpoints))
    _, first_indices, ranks = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    return build_star_edges(
        endpoints.take(first_indices),
        union_sets(np.arange(len(first_indices)), *ranks.reshape(2, -1)),
    )


def _contract_batches(batches: Batches) -> Batches:
    return map(_contract_edges, filter(len, batches))


def _contract_partition(batches: Batches) -> Batches:
    if non_empty_batches := list(filter(len, batches)):
        yield _contract_edges(pa.concat_batches(non_empty_batches))


def _are_stars_disjoint(star_edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = star_edges.select(
        posexplode(array("root", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter("has_parent = 1 AND links > 1").isEmpty()
