"""A histogram-based random forest regressor for training sets too large for MLlib's implementation.

MLlib caches a bootstrap count and a node ID for every example in every tree, which takes kilobytes per
example. Here each example is stored once, as one byte per binned feature plus its label. Bootstrap counts
are regenerated from the same seed on each pass, and every tree still trains on a bootstrap of all examples.

One Spark job grows all trees by one level: tasks aggregate their examples into histograms, a shuffle
merges them by tree, and only the best splits are collected. Only the smaller of two sibling leaves is
aggregated; the other's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    log2,
    posexplode,
    spark_partition_id,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Examples per block, sized so that a block's arrays fit in a CPU core's cache.
_BLOCK_EXAMPLES = 16_384

# Trees are stored as complete binary trees, so each level doubles their size.
MAX_DEPTH = 14

# A task stores and shuffles one histogram per pair of sibling leaves, regardless of its example count.
_LEAVES_PER_TASK = 12_800
_EXAMPLES_PER_TASK = 4_000_000

# Candidate bin edges are rounded up to this many bits of precision to bound their cardinality.
_EDGE_DIGITS = 10

# Up to this depth, per-node bitsets are cheaper than traversing the tree for each example.
_BITWISE_LEVELS = 8

# Shuffled examples take more space than packed blocks, so only one concurrent fit packs at a time.
_PACKING = threading.Lock()


class TreeEnsemble(NamedTuple):
    """Complete binary trees stored as arrays with one row per tree. Node ``n`` has children ``2n`` and ``2n + 1``.

    The root is node 1. An example goes right if its bin for the node's ``feature`` exceeds the
    ``last_left`` threshold. Unsplit nodes send every example left. ``values`` holds the leaf predictions.
    """

    feature: np.ndarray
    last_left: np.ndarray
    values: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.values.shape[1].bit_length() - 1


class TreeLayout:
    """Traversal layout of a single tree, for a :class:`BinnedBlock` with bin indices below ``width``.

    ``splits`` encodes each node's feature and threshold bin as an index, level by level. Within a level,
    nodes are ordered by ``places``: left children at their parents' positions, then all right children.
    """

    def __init__(self, trees: TreeEnsemble, tree_id: int, width: int):
        self.feature = trees.feature[tree_id]
        self.last_left = trees.last_left[tree_id]
        self.places = [np.zeros(1, np.intp)]
        self.splits = []
        for level in range(trees.depth):
            nodes = self.places[level] + (1 << level)
            self.splits.append(self.feature[nodes] * width + self.last_left[nodes])
            self.places.append(
                np.concatenate([2 * self.places[level], 2 * self.places[level] + 1])
            )


class BinnedBlock:
    """A block of binned examples, indexed for traversing many trees.

    Each column of ``bins`` is an example, with bin indices below ``width``. Every candidate split is
    precomputed as a bitset over the examples, so a tree's upper levels process 64 examples per operation.
    """

    def __init__(self, bins: np.ndarray, width: int):
        self._bins = np.ascontiguousarray(bins)
        self._count = bins.shape[1]
        padded = np.pad(bins, ((0, 0), (0, -self._count % 64)))
        thresholds = np.arange(width, dtype=bins.dtype)[:, None]
        right_masks = np.concatenate(
            [np.packbits(row > thresholds, axis=1) for row in padded]
        ).view(np.uint64)
        # Row ``n`` is the bitset of examples that go right at split ``n``; row ``~n`` holds those that go left.
        self._sides = np.concatenate([right_masks, ~right_masks[::-1]])
        self._members = np.empty(
            (2 << _BITWISE_LEVELS, right_masks.shape[1]), np.uint64
        )

    def leaves(self, layout: TreeLayout) -> np.ndarray:
        """Return the leaf index of each example."""
        upper_splits = layout.splits[:_BITWISE_LEVELS]
        positions = self._descend(upper_splits).astype(np.intp)
        for level in range(len(upper_splits), len(layout.splits)):
            nodes = slice(1 << level, 2 << level)
            flat_indices = (layout.feature[nodes] * self._count).take(
                positions, mode="wrap"
            )
            flat_indices += np.arange(self._count)
            thresholds = (
                layout.last_left[nodes]
                .astype(self._bins.dtype)
                .take(positions, mode="wrap")
            )
            positions += positions
            positions += self._bins.take(flat_indices, mode="wrap") > thresholds
        return positions

    def reaching(
        self, layout: TreeLayout, leaf_mask: np.ndarray, example_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of examples in ``example_mask`` that reach a selected leaf, and their parent node positions.

        ``leaf_mask`` must select exactly one leaf from each sibling pair.
        """
        if not 0 < len(layout.splits) <= _BITWISE_LEVELS + 1:
            leaves = self.leaves(layout)
            indices = (example_mask & leaf_mask.take(leaves, mode="wrap")).nonzero()[0]
            return indices, leaves.take(indices, mode="wrap") >> 1
        *upper_splits, last_splits = layout.splits
        parents = self._descend(upper_splits)
        members = self._members[len(last_splits) : 2 * len(last_splits)]
        self._sides.take(
            np.where(leaf_mask[::2][layout.places[-2]], ~last_splits, last_splits),
            axis=0,
            out=members,
            mode="wrap",
        )
        members &= self._members[: len(last_splits)]
        indices = (example_mask & self._in_any(members).view(bool)).nonzero()[0]
        return indices, parents.take(indices, mode="wrap").astype(np.intp)

    def _descend(self, levels: Sequence[np.ndarray]) -> np.ndarray:
        """Return each example's node position after ``levels``, leaving those nodes' bitsets in ``_members``."""
        positions = np.zeros(self._count, np.uint8)
        self._members[0] = ~np.uint64(0)
        for splits in levels:
            left = self._members[: len(splits)]
            right = self._members[len(splits) : 2 * len(splits)]
            self._sides.take(splits, axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            positions += positions
            positions += self._in_any(right)
        return positions

    def _in_any(self, members: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.bitwise_or.reduce(members).view(np.uint8), count=self._count
        )


class BinnedForestModel(
    Transformer,
    HasInputCols,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A pipeline stage that adds the mean prediction of its trees. Input columns must be non-null doubles."""

    edges = Param(
        Params._dummy(),
        "edges",
        "for each input column, the upper edges of all its bins but the last",
    )
    trees = Param(Params._dummy(), "trees", "the arrays of the trees, as nested lists")

    def _transform(self, df: DataFrame) -> DataFrame:
        edges = self.getOrDefault(self.edges)
        trees = TreeEnsemble(*map(np.array, self.getOrDefault(self.trees)))
        width = _max_bin_count(edges)
        layouts = [
            TreeLayout(trees, tree_id, width) for tree_id in range(len(trees.values))
        ]

        @arrow_udf("double")
        def predict_batch(*features: pa.Array) -> pa.Array:
            bins = _bin_features(features, edges)
            prediction_sums = np.zeros(len(features[0]))
            for start in range(0, len(prediction_sums), _BLOCK_EXAMPLES):
                block_slice = slice(start, start + _BLOCK_EXAMPLES)
                block = BinnedBlock(bins[:, block_slice], width)
                for layout, leaf_values in zip(layouts, trees.values):
                    prediction_sums[block_slice] += leaf_values.take(
                        block.leaves(layout), mode="wrap"
                    )
            return pa.array(
                np.clip(
                    prediction_sums / len(trees.values),
                    trees.values.min(),
                    trees.values.max(),
                )
            )

        return df.withColumn(
            self.getPredictionCol(), predict_batch(*self.getInputCols())
        )


def compute_bin_edges(
    examples: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Compute ascending edges that divide each feature into at most ``max_bins`` approximate quantile bins."""
    values_df = examples.select(
        posexplode(F.array(*features)).alias("feature", "value")
    )
    step = F.pow(2.0, floor(log2(F.abs("value") + 1)) - _EDGE_DIGITS)
    rounded_df = (
        values_df.groupBy("feature", "value")
        .count()
        .withColumn("value", ceil(col("value") / step) * step)
    )
    value_counts = np.array(
        sorted(rounded_df.groupBy("feature", "value").sum("count").collect())
    )
    edges = {}
    for feature_index, name in enumerate(features):
        _, values, counts = value_counts[value_counts[:, 0] == feature_index].T
        cut_points, cdf = values[:-1], counts.cumsum()[:-1] / counts.sum()
        if len(cut_points) >= max_bins:
            cut_points = np.unique(
                [
                    cut_points[np.abs(cdf - i / max_bins).argmin()]
                    for i in range(1, max_bins)
                ]
            )
        edges[name] = cut_points.tolist()
    return edges


def fit_binned_forest(
    examples: DataFrame,
    count: int,
    edges: dict[str, list[float]],
    trees: int,
    seed: int,
    max_depth: int,
    min_samples_leaf: int,
) -> BinnedForestModel:
    """Fit each tree to its own Poisson bootstrap of all ``count`` examples, minimizing squared error on ``target``.

    Any feature in ``edges`` may be split at any of its edges, provided each child gets at least
    ``min_samples_leaf`` bootstrap samples. Sampling depends on ``seed`` and on each example's partition
    and position, so the caller must ensure deterministic partitioning and row order.
    """
    sc = examples.sparkSession.sparkContext
    pack = partial(_packed, list(edges.values()))
    # Coalesce because starting a Python task costs about as much as packing a small partition.
    partitioned_df = examples.select(
        spark_partition_id().alias("part"), *edges, "target"
    )
    partitioned_df = partitioned_df.coalesce(_task_count(count, sc.defaultParallelism))
    packed_df = partitioned_df.mapInArrow(
        pack, "part int, block int, bins binary, targets binary"
    )
    with ExitStack() as stack:
        with _PACKING:
            blocks = packed_df.rdd.map(
                partial(_unpack_block, list(edges.values()), trees, seed)
            )
            stack.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            target_sum = blocks.map(lambda block: block[2].sum()).sum()
            blocks.cleanShuffleDependencies(blocking=True)
        ensemble = TreeEnsemble(
            np.zeros((trees, 1), int),
            np.zeros((trees, 1), int),
            np.full((trees, 1), target_sum / count),
        )
        leaf_mask, histograms = np.ones((trees, 1), bool), None
        for _ in range(max_depth):
            group_count = math.ceil(ensemble.values.size / _LEAVES_PER_TASK)
            groups = [range(start, trees, group_count) for start in range(group_count)]
            coalesced_blocks = blocks.coalesce(
                _task_count(count, max(2, sc.defaultParallelism // group_count))
            )
            broadcast_state = sc.broadcast((tuple(ensemble), leaf_mask))
            stack.callback(broadcast_state.destroy)
            histograms = _compute_level_histograms(
                broadcast_state,
                coalesced_blocks,
                histograms,
                groups,
                _max_bin_count(edges.values()),
            )
            stack.callback(histograms.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            ensemble, leaf_mask = _add_tree_level(
                broadcast_state, histograms, min_samples_leaf
            )
    model = BinnedForestModel()
    arrays = [array.tolist() for array in ensemble]
    return model.copy(
        {
            model.inputCols: list(edges),
            model.edges: list(edges.values()),
            model.trees: arrays,
        }
    )


def _compute_level_histograms(
    shared: Broadcast,
    blocks: RDD,
    parent_histograms: RDD | None,
    groups: Sequence[range],
    width: int,
) -> RDD:
    """Compute leaf histograms keyed by tree, using ``parent_histograms`` and one pass over the blocks per tree group."""
    partial_histograms = [
        blocks.mapPartitions(partial(_compute_histograms, shared, group, width))
        for group in groups
    ]
    histograms = blocks.context.union(partial_histograms).reduceByKey(
        add, max(len(groups), blocks.context.defaultParallelism)
    )
    if parent_histograms is None:
        return histograms
    pairs = histograms.join(parent_histograms, histograms.getNumPartitions())
    return pairs.mapPartitions(
        partial(_add_sibling_histograms, shared), preservesPartitioning=True
    )


def _add_tree_level(
    shared: Broadcast, histograms: RDD, min_samples_leaf: int
) -> tuple[TreeEnsemble, np.ndarray]:
    """Return the trees grown by one level, and a mask selecting the smaller leaf of each sibling pair."""
    trees = TreeEnsemble(*shared.value[0])
    splits = histograms.map(
        lambda kv: (
            kv[0],
            *_find_best_splits(
                kv[1], TreeEnsemble(*shared.value[0]).values[kv[0]], min_samples_leaf
            ),
        )
    )
    _, feature, thresholds, leaf_values, is_smaller = map(
        np.array, zip(*sorted(splits.collect()))
    )
    splits.cleanShuffleDependencies()
    return (
        TreeEnsemble(
            np.hstack([trees.feature, feature]),
            np.hstack([trees.last_left, thresholds]),
            leaf_values,
        ),
        is_smaller,
    )


def _task_count(example_count: int, parallelism: int) -> int:
    """Return the number of tasks needed for ``example_count``, rounded up to a multiple of ``parallelism``."""
    return parallelism * math.ceil(example_count / parallelism / _EXAMPLES_PER_TASK)


def _max_bin_count(edges: Iterable[Sequence[float]]) -> int:
    return max(map(len, edges)) + 1


def _bin_dtype(edges: Sequence[Sequence[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bin_features(
    features: Sequence[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return one row of bin indices per feature. Bins include their upper edge."""
    return np.array(
        [
            np.searchsorted(cut_points, values)
            for cut_points, values in zip(edges, features)
        ],
        _bin_dtype(edges),
    )


def _packed(
    edges: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize examples, yielding one row per block of each source partition (``part``)."""
    for partition_id, partition_batches in groupby(
        _split_batches_by_part(batches), lambda batch: batch["part"][0].as_py()
    ):
        for block_id, block in enumerate(_rebatch_into_blocks(partition_batches)):
            bins = _bin_features(block.columns[1:-1], edges)
            targets = block["target"].to_numpy()
            block_key = {
                "part": np.int32([partition_id]),
                "block": np.int32([block_id]),
            }
            yield pa.record_batch(
                {**block_key, "bins": [bins.tobytes()], "targets": [targets.tobytes()]}
            )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["part"].to_numpy(), prepend=-1))
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch into blocks of up to ``_BLOCK_EXAMPLES`` rows, independent of the session's Arrow batch size."""
    buffered = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while len(remaining) >= _BLOCK_EXAMPLES:
            yield remaining[:_BLOCK_EXAMPLES]
            remaining = remaining[_BLOCK_EXAMPLES:]
        buffered = remaining.to_batches() if len(remaining) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _unpack_block(
    edges: Sequence[Sequence[float]], trees: int, seed: int, row: tuple
) -> tuple[np.ndarray, ...]:
    """Deserialize a block, returning its per-tree bootstrap RNG states, bins and targets."""
    partition_id, block_id, bins, targets = row
    rngs = (
        np.random.SFC64([tree_id, partition_id, block_id, seed % (1 << 64)])
        for tree_id in range(trees)
    )
    rng_states = np.array([rng.state["state"]["state"] for rng in rngs])
    return (
        rng_states,
        np.frombuffer(bins, _bin_dtype(edges)).reshape(len(edges), -1),
        np.frombuffer(targets),
    )


def _compute_histograms(
    shared: Broadcast, group: range, width: int, blocks: Iterable[tuple]
) -> Iterable[tuple[int, np.ndarray]]:
    """Aggregate the bootstrap sample of each tree in ``group`` by feature, selected leaf and bin.

    The real part holds the sample count and the imaginary part the target sum, so one addition updates both.
    """
    trees = TreeEnsemble(*shared.value[0])
    leaf_mask = shared.value[1]
    histograms = {}
    # A lookup table indexed by 16 random bits is many times faster than NumPy's Poisson sampler.
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    poisson_table = np.searchsorted(
        poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    in_bag_threshold = np.uint16(poisson_table.searchsorted(1))
    layouts = {tree_id: TreeLayout(trees, tree_id, width) for tree_id in group}
    rng = np.random.SFC64(0)
    base_state = rng.state
    for rng_states, bins, targets in blocks:
        block = BinnedBlock(bins, width)
        unweighted_stats = 1 + 1j * targets
        # Store each example's bins contiguously, padded to whole machine words, for faster lookups.
        bins_by_example = np.pad(bins, ((0, -len(bins) % 8), (0, 0))).T.copy()
        for tree_id, layout in layouts.items():
            if tree_id not in histograms:
                histograms[tree_id] = np.zeros(
                    (len(bins), leaf_mask[tree_id].sum(), width), complex
                )
            rng.state = {**base_state, "state": {"state": rng_states[tree_id]}}
            random_bits = rng.random_raw(len(targets) // 4 + 1).view(np.uint16)[
                : len(targets)
            ]
            sampled_indices, offsets = block.reaching(
                layout, leaf_mask[tree_id], random_bits >= in_bag_threshold
            )
            offsets *= width
            stats = unweighted_stats.take(sampled_indices, mode="wrap")
            stats *= poisson_table.take(
                random_bits.take(sampled_indices, mode="wrap"), mode="wrap"
            )
            for histogram, feature_bins in zip(
                histograms[tree_id],
                bins_by_example.take(sampled_indices, axis=0, mode="wrap").T,
            ):
                np.add.at(histogram.ravel(), offsets + feature_bins, stats)
    return histograms.items()


def _add_sibling_histograms(
    shared: Broadcast, pairs: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield all leaf histograms for each tree, deriving each missing sibling by subtraction from its parent."""
    for tree_id, (child_histograms, parent_histograms) in pairs:
        leaf_mask = shared.value[1][tree_id]
        histograms = (parent_histograms - child_histograms).repeat(2, axis=1)
        histograms[:, leaf_mask] = child_histograms
        # Floating-point subtraction can leave a rounding error in empty bins.
        histograms[histograms.real == 0] = 0
        yield tree_id, histograms


def _find_best_splits(
    histograms: np.ndarray, leaf_values: np.ndarray, min_samples_leaf: int
) -> tuple[np.ndarray, ...]:
    """Find the best split for each leaf from one tree's histograms.

    Return the split features, threshold bins, child values, and a mask selecting the child with fewer
    bootstrap samples in each pair.
    """
    left = histograms.swapaxes(0, 1).cumsum(axis=2)
    totals = left[:, 0, -1]
    right = left[:, :, -1:] - left
    leaves = np.arange(len(leaf_values))
    gains = left.real * right.real * (_mean_target(left) - _mean_target(right)) ** 2
    gains[np.minimum(left.real, right.real) < min_samples_leaf] = 0
    feature, thresholds = np.divmod(
        gains.reshape(len(leaf_values), -1).argmax(axis=1), histograms.shape[2]
    )
    best = leaves, feature, thresholds
    is_split = gains[best] > 0
    unsplit_values = np.where(totals.real > 0, _mean_target(totals), leaf_values)
    child_values = np.where(
        is_split, [_mean_target(left[best]), _mean_target(right[best])], unsplit_values
    )
    left_is_smaller = is_split & (left[best].real < right[best].real)
    is_smaller = np.array([left_is_smaller, ~left_is_smaller])
    return (
        feature,
        np.where(is_split, thresholds, histograms.shape[2] - 1),
        child_values.T.ravel(),
        is_smaller.T.ravel(),
    )


def _mean_target(stats: np.ndarray) -> np.ndarray:
    return stats.imag / np.maximum(stats.real, 1)
