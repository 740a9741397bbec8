"""Near-duplicate vector detection using a subspace pigeonhole join.

Unit vectors have a cosine similarity of at least ``t`` when their squared distance is at most ``2 - 2t``.
That distance is a sum over coordinate blocks, so a similar pair is within a proportional share of the
distance bound in at least one block. A random rotation first spreads differences across all blocks.

Each block is range-joined on a grid: a vector has one home cell and is replicated (as a ``visitor``) to
higher-numbered cells within the block's bound. Candidate pairs are then verified on the full vectors.
A pair counts only in its first matching block, so tasks emit counts and spanning edges instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    inline,
    lit,
    log2,
    nullif,
    size,
    when,
)

from airledger.llm.components import EDGE_SCHEMA, find_connected_components, union_sets
from airledger.llm.tables import MAX_LONG, row_key
from airledger.llm.tasks import as_matrix, materialize
from airledger.llm.tiles import with_tile_pairs

# Rotated coordinates are quantized to multiples of 1 / scale. This makes their distances exact in
# single precision, so all tasks agree on a pair's first matching block.
_QUANTIZATION_SCALE = 2**10

# Sums and products of integers of this magnitude are exact in double precision, regardless of evaluation order.
_FLOAT32_EXACT_LIMIT = 2**24

_BATCH_ROWS = 256
_CELL_KEY = ("label", "dims", "block", "cell")


@dataclass(frozen=True)
class SubspaceJoin:
    """Join settings. ``threshold`` is the minimum cosine similarity; the others only affect performance.

    Cells are bisected along successive coordinates of a block until they hold about ``cell_size``
    vectors, excluding replicas. A cell that still exceeds ``tile_size`` rows is compared tile by tile.
    """

    threshold: float = 0.93
    block_dims: int = 8
    cell_size: int = 2048
    tile_size: int = 4096
    seed: int = 42
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.block_dims, self.cell_size, self.tile_size) < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    def blocks(self, unit_vectors: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return each block's rotated coordinates and its squared distance bound, widened for rounding error."""
        dims = unit_vectors.shape[1]
        if dims not in self._rotations:
            rotation, _ = np.linalg.qr(
                np.random.default_rng(self.seed).normal(size=(dims, dims))
            )
            self._rotations[dims] = np.rint(rotation * _FLOAT32_EXACT_LIMIT)
        rotated = np.rint(
            np.rint(unit_vectors * _FLOAT32_EXACT_LIMIT)
            @ self._rotations[dims]
            * (_QUANTIZATION_SCALE / _FLOAT32_EXACT_LIMIT**2)
        ).astype(np.float32)
        distance_bound = (
            math.sqrt(2 - 2 * self.threshold) * _QUANTIZATION_SCALE
            + math.sqrt(dims)
            + 1
        ) ** 2
        blocks = np.hsplit(rotated, range(self.block_dims, dims, self.block_dims))
        return [
            (block, math.ceil(distance_bound * block.shape[1] / dims))
            for block in blocks
        ]


def find_embedding_components(
    vectors: DataFrame, join_config: SubspaceJoin = SubspaceJoin()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id, embedding, label``.

    Rows match if they have the same label and dimension and their cosine similarity, in double precision,
    meets the threshold. No match is missed. ``component_id`` is the smallest id in a row's connected
    component, and the row with that id is kept.

    A row has no matches if its label is null, or its vector is null, empty or zero, or contains a
    null or non-finite value. Each row counts as a separate vector, so duplicate rows match each other
    and get the same result. A null id sorts last and is never kept. Extra columns are ignored, and
    empty input produces no rows.
    """
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    cleaned = vectors.select(
        "vec_id", "label", when(is_valid, embedding).alias("embedding")
    )

    duplicate_groups = cleaned.filter("embedding IS NOT NULL").groupBy(
        "label", "embedding"
    )
    node_key = F.min(row_key("vec_id", "label", "embedding")).alias("node")
    nodes = materialize(
        duplicate_groups.agg(node_key, count("*").alias("copies")), "distinct-vectors"
    )
    edges = materialize(_find_similarity_edges(nodes, join_config), "vector-links")
    match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = match_counts.join(
        find_connected_components(edges.filter("node != root")), "node", "left"
    )

    results = cleaned.join(
        nodes.join(matched_nodes, "node", "left"), ["label", "embedding"], "left"
    )
    component_id = coalesce(
        nullif(coalesce("root.id", "node.id"), lit(MAX_LONG)), "vec_id"
    )
    return results.select(
        "vec_id",
        (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _find_similarity_edges(nodes: DataFrame, join_config: SubspaceJoin) -> DataFrame:
    """Return each node's matching row count and local root, for every comparison group in which it has matches."""
    nodes = nodes.withColumn("dims", size("embedding"))
    split_depth = greatest(
        ceil(log2(count("*") / join_config.cell_size)), lit(0)
    ).alias("halvings")
    nodes_with_depth = nodes.join(
        materialize(nodes.groupBy("label", "dims").agg(split_depth), "label-sizes"),
        ["label", "dims"],
    )
    nodes_with_cells = materialize(
        nodes_with_depth.withColumn("cells", _assign_cells(join_config)).drop(
            "halvings"
        ),
        "vector-cells",
    )
    cell_members = with_tile_pairs(
        nodes_with_cells.select(*nodes.columns, inline("cells")),
        _CELL_KEY,
        join_config.tile_size,
    )

    def compare_group(group: pa.Table) -> pa.Table:
        return _compare_cell_vectors(
            group.sort_by("visitor").combine_chunks().to_batches()[0], join_config
        )

    return cell_members.groupBy(*_CELL_KEY, "low_tile", "high_tile").applyInArrow(
        compare_group, f"{EDGE_SCHEMA}, links bigint"
    )


def _l2_normalize(embeddings: pa.ListArray) -> np.ndarray:
    values = as_matrix(embeddings).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def _assign_cells(join_config: SubspaceJoin) -> Column:
    """Return each vector's home and replica cells. Cell id bits encode the signs of a block's leading coordinates."""

    @arrow_udf("array<struct<block: int, cell: int, visitor: boolean>>")
    def compute_cells(
        embeddings: pa.Array, dims: pa.Array, split_depths: pa.Array
    ) -> pa.Array:
        assignments = [[] for _ in range(len(embeddings))]
        shapes = np.column_stack([dims, split_depths])
        for shape in np.unique(shapes, axis=0):
            row_indices = np.flatnonzero((shapes == shape).all(axis=1))
            for block, (coordinates, distance_bound) in enumerate(
                join_config.blocks(_l2_normalize(embeddings.take(row_indices)))
            ):
                for row, cell, is_replica in _find_candidate_cells(
                    coordinates[:, : shape[1]], distance_bound
                ):
                    assignments[row_indices[row]].append((block, cell, is_replica))
        return pa.array(
            assignments,
            pa.list_(
                pa.struct(
                    {"block": pa.int32(), "cell": pa.int32(), "visitor": pa.bool_()}
                )
            ),
        )

    return compute_cells("embedding", "dims", "halvings")


def _find_candidate_cells(
    coordinates: np.ndarray, distance_bound: int
) -> Iterator[tuple[int, int, bool]]:
    bits = 1 << np.arange(coordinates.shape[1])
    home_cells = (coordinates > 0) @ bits
    for flip_mask in range(1 << len(bits)):
        squared_distance = np.square(coordinates[:, flip_mask & bits > 0]).sum(axis=1)
        for row in np.flatnonzero(
            (squared_distance <= distance_bound)
            & (home_cells ^ flip_mask >= home_cells)
        ):
            yield row, int(home_cells[row] ^ flip_mask), flip_mask > 0


def _compare_cell_vectors(group: pa.RecordBatch, join_config: SubspaceJoin) -> pa.Table:
    """Compare a cell's non-replica rows, which must come first, with all later rows, within one tile or across two."""
    unit_vectors = _l2_normalize(group["embedding"])
    copy_counts = group["copies"].to_numpy()
    tile_ids = group["tile"].to_numpy()
    *prior_blocks, block = join_config.blocks(unit_vectors)[
        : group["block"][0].as_py() + 1
    ]
    n_home_rows = group["visitor"].false_count
    is_cross_tile = group["low_tile"][0] != group["high_tile"][0]

    match_counts = np.zeros(len(group), np.int64)
    roots = np.arange(len(group))
    for start in range(0, n_home_rows, _BATCH_ROWS):
        left = np.arange(start, min(start + _BATCH_ROWS, n_home_rows))
        right = np.arange(start, len(group))
        pair_mask = _within_distance_bound(*block, left, right) & (
            left[:, None] < right
        )
        if is_cross_tile:
            pair_mask &= tile_ids[left, None] != tile_ids[right]
        left, right, pair_mask = _drop_unpaired_rows(left, right, pair_mask)
        left, right, pair_mask = _drop_unpaired_rows(
            left,
            right,
            pair_mask
            & (unit_vectors[left] @ unit_vectors[right].T >= join_config.threshold),
        )
        for prior_block in prior_blocks:
            pair_mask &= ~_within_distance_bound(*prior_block, left, right)
        match_counts[left] += pair_mask @ copy_counts[right]
        match_counts[right] += copy_counts[left] @ pair_mask
        rows, columns = np.nonzero(pair_mask)
        roots = union_sets(roots, left[rows], right[columns])

    matched_indices = np.flatnonzero(match_counts)
    nodes = group["node"]
    return pa.table(
        {
            "node": nodes.take(matched_indices),
            "root": nodes.take(roots[matched_indices]),
            "links": match_counts[matched_indices],
        }
    )


def _within_distance_bound(
    coordinates: np.ndarray, distance_bound: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left_coords = coordinates[left]
    right_coords = coordinates[right]
    return np.square(right_coords).sum(
        axis=1
    ) - 2 * left_coords @ right_coords.T <= distance_bound - np.square(left_coords).sum(
        axis=1, keepdims=True
    )


def _drop_unpaired_rows(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]
