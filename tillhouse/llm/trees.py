"""Forests of binary trees over numeric features, stored as flat arrays."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

Split = tuple[int, float]

_ROWS_PER_BATCH = 256


class Forest(NamedTuple):
    """A tree ensemble. Each node routes rows to `child`, or to `child + 1` if above `threshold`.

    A leaf points to itself and has an infinite threshold, so further traversal steps are no-ops.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def mean_value(self, features: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf value across all trees. `features` must be finite."""
        means = np.zeros(len(features))
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = features[start : start + _ROWS_PER_BATCH]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                values = np.take_along_axis(batch, self.feature[nodes], axis=1)
                nodes = self.child[nodes] + (values > self.threshold[nodes])
            means[start : start + len(batch)] = self.value[nodes].mean(axis=1)
        return means


def fit_forest(
    features: np.ndarray,
    samples: Iterable[np.ndarray],
    choose_split: Callable[[np.ndarray], Split | None],
    leaf_value: Callable[[np.ndarray, int], float],
    max_depth: int,
) -> Forest:
    """Fit one tree per sample of row indices.

    `choose_split(rows)` returns a node's feature index and threshold, or None to make it a leaf
    with value `leaf_value(rows, depth)`.
    """
    roots, nodes, forest_depth = [], [], 0
    for sample in samples:
        roots.append(len(nodes))
        stack = [(len(nodes), sample, 0)]
        nodes.append(None)
        while stack:
            node, rows, depth = stack.pop()
            split = choose_split(rows) if depth < max_depth and len(rows) > 1 else None
            if split is None:
                nodes[node] = (0, np.inf, node, leaf_value(rows, depth))
                forest_depth = max(forest_depth, depth)
                continue
            left_child = len(nodes)
            right_mask = features[rows, split[0]] > split[1]
            nodes[node] = (*split, left_child, 0.0)
            nodes += [None, None]
            stack += [
                (left_child, rows[~right_mask], depth + 1),
                (left_child + 1, rows[right_mask], depth + 1),
            ]
    return Forest(np.array(roots), *map(np.array, zip(*nodes)), forest_depth)
