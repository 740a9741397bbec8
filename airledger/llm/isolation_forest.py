"""Isolation forest anomaly detection: outliers take fewer random splits to isolate than inliers.

See Liu, Ting and Zhou, "Isolation Forest", ICDM 2008.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Isolation trees in binary heap layout, one per array row: node ``n`` has children ``2n`` and ``2n + 1``.

    An unsplit node routes every sample left, so all paths end at the last level.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls, samples: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subset of ``samples``."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(samples))
        max_depth = max(rows_per_tree - 1, 0).bit_length()
        shape = (n_trees, 2 << max_depth)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )

        def split_node(
            tree: int, node: int, depth: int, node_samples: np.ndarray
        ) -> None:
            low = node_samples.min(axis=0, initial=np.inf)
            high = node_samples.max(axis=0, initial=-np.inf)
            candidate_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(candidate_features):
                forest.path_length[tree, node << (max_depth - depth)] = (
                    depth + _average_path_length(len(node_samples))
                )
                return
            feature = forest.feature[tree, node] = candidate_features[
                rng.integers(len(candidate_features))
            ]
            threshold = forest.cut[tree, node] = rng.uniform(
                low[feature], high[feature]
            )
            right_mask = node_samples[:, feature] > threshold
            split_node(tree, 2 * node, depth + 1, node_samples[~right_mask])
            split_node(tree, 2 * node + 1, depth + 1, node_samples[right_mask])

        for tree in range(n_trees):
            split_node(
                tree, 1, 0, samples[rng.permutation(len(samples))[:rows_per_tree]]
            )
        return forest

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return an anomaly score in [0, 1] for each sample: near 1 for outliers, at most about 0.5 for inliers."""
        if self.rows_per_tree < 2:
            return np.full(len(samples), 0.5)
        total_path_length = np.zeros(len(samples))
        sample_indices = np.arange(len(samples))
        for feature, threshold, path_length in zip(
            self.feature, self.cut, self.path_length
        ):
            node = np.ones(len(samples), np.intp)
            for _ in range((self.rows_per_tree - 1).bit_length()):
                node = 2 * node + (
                    samples[sample_indices, feature[node]] > threshold[node]
                )
            total_path_length += path_length[node]
        return 2 ** -(
            total_path_length / len(self.cut) / _average_path_length(self.rows_per_tree)
        )


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` samples."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )
