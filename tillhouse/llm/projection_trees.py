"""Balanced random-projection trees for maximum inner product search.

Vectors are augmented with one component that gives them all the same norm, and queries are padded
with a zero. The largest inner product is then the smallest angle, which hyperplane splits can find.
"""

import heapq
from typing import NamedTuple

import numpy as np

# A split's direction is the difference of two randomly initialized centroids, refined by 2-means.
# These limit the number of iterations and how many of the node's points are used.
REFINEMENT_ITERATIONS = 4
POINTS_PER_SPLIT = 1_024


class ProjectionForest(NamedTuple):
    """Complete binary trees in heap layout: the root is 1, and node n has children 2n and 2n + 1.

    `normals` and `cuts` (split thresholds) are indexed by tree and node. Leaves are numbered across
    all trees, and `sizes` holds the number of sample points in each.
    """

    normals: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray
    radius: float

    @property
    def length(self) -> int:
        """The dimension of the input vectors."""
        return self.normals.shape[2] - 1

    @property
    def leaf_count(self) -> int:
        return self.cuts.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        points = _project_to_sphere(vectors, self.radius)
        trees, leaves_per_tree = self.cuts.shape
        leaves = np.empty((len(points), trees), np.int64)
        for tree, (normals, thresholds) in enumerate(zip(self.normals, self.cuts)):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("pd,pd->p", points, normals[nodes]) > thresholds[nodes]
                )
            leaves[:, tree] = tree * leaves_per_tree + nodes - leaves_per_tree
        return leaves

    def visit(
        self, query: np.ndarray, min_leaves: int, min_points: int = 0
    ) -> list[int]:
        """Return the leaves to probe for a query, in best-first order across all trees.

        Returns `min_leaves` leaves, or more if needed to guarantee `min_points` distinct points.
        A branch's priority is the sum of the squared distances to the planes crossed to reach it.
        """
        trees, leaves_per_tree = self.cuts.shape
        direction = np.append(query / np.hypot.reduce(np.abs(query)), 0)
        margins = (self.normals @ direction - self.cuts).tolist()
        queue = [(0.0, tree, 1) for tree in range(trees)]
        leaves = []
        point_counts = [0] * trees
        while queue and (len(leaves) < min_leaves or max(point_counts) < min_points):
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaves.append(tree * leaves_per_tree + node - leaves_per_tree)
            point_counts[tree] += self.sizes[leaves[-1]]
        return leaves


def fit_projection_forest(
    sample: np.ndarray, trees: int, depth: int, seed: int
) -> ProjectionForest:
    """Fit trees of the given `depth`, splitting each node at the median of a projection."""
    rng = np.random.default_rng(seed)
    radius = float(np.hypot.reduce(np.abs(sample), axis=1).max(initial=0)) or 1.0
    points = _project_to_sphere(sample, radius)
    normals = np.zeros((trees, 1 << depth, points.shape[1]))
    thresholds = np.zeros((trees, 1 << depth))
    sizes = []
    for tree in range(trees):
        points_by_node = {1: rng.permutation(points)}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points) > 1:
                normals[tree, node] = _find_split_direction(
                    node_points[:POINTS_PER_SPLIT], rng
                )
                thresholds[tree, node] = np.median(node_points @ normals[tree, node])
            is_right = node_points @ normals[tree, node] > thresholds[tree, node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        sizes += map(len, points_by_node.values())
    return ProjectionForest(normals, thresholds, np.array(sizes), radius)


def _find_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    centroid_a, centroid_b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(REFINEMENT_ITERATIONS):
        closer_to_a = (points - (centroid_a + centroid_b) / 2) @ (
            centroid_a - centroid_b
        ) > 0
        if closer_to_a.all() or not closer_to_a.any():
            break
        centroid_a = points[closer_to_a].mean(axis=0)
        centroid_b = points[~closer_to_a].mean(axis=0)
    direction = centroid_a - centroid_b
    if np.linalg.norm(direction) < 1e-9:
        direction = rng.normal(size=len(centroid_a))
    return direction / np.linalg.norm(direction)


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0)))
    )
