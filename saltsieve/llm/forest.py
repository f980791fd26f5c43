"""A random projection forest over one shard of vectors (Dasgupta and Freund, 2008)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees that recursively bisect a set of unit vectors, each along its own random directions.

    Every split is at the median, so a tree is complete: node *n* has children 2*n* and 2*n* + 1.

    :param normals: normal vectors of the splitting hyperplanes, indexed by tree and node.
    :param offsets: projection thresholds of the splits, indexed by tree and node.
    :param members: vector indices in leaf order, one row per tree.
    """

    normals: np.ndarray
    offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> "Forest":
        """Build a forest, splitting along lines between random point pairs to adapt to the data."""
        num_points, dimension = points.shape
        depth = max(0, math.ceil(math.log2(num_points / max(leaf_size, 2))))
        forest = cls(
            np.zeros((num_trees, 1 << depth, dimension), np.float32),
            np.zeros((num_trees, 1 << depth), np.float32),
            np.tile(
                np.arange(num_points, dtype=np.min_scalar_type(num_points)),
                (num_trees, 1),
            ),
        )
        for normals, offsets, members in zip(
            forest.normals, forest.offsets, forest.members
        ):
            for level in range(depth):
                boundaries = np.arange((1 << level) + 1) * num_points >> level
                for position, (start, stop) in enumerate(pairwise(boundaries.tolist())):
                    node_points = points.take(members[start:stop], axis=0)
                    i, j = rng.choice(len(node_points), 2, replace=False).tolist()
                    normal = node_points[i] - node_points[j]
                    normal /= np.linalg.norm(normal) or 1
                    projections = node_points @ normal
                    middle = ((2 * position + 1) * num_points >> (level + 1)) - start
                    order = projections.argpartition([middle - 1, middle])
                    members[start:stop] = members[start:stop][order]
                    left_max = projections[order[middle - 1]]
                    right_min = projections[order[middle]]
                    normals[(1 << level) + position] = normal
                    offsets[(1 << level) + position] = (left_max + right_min) / 2
        return forest

    def leaves_near(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vector indices of every leaf in every tree, in best-first order.

        One priority queue holds the unexplored branches of all trees, ordered by the sum of squared
        margins crossed to reach them. This favours the trees that split best around the query.
        """
        (num_trees, num_leaves), num_points = self.offsets.shape, self.members.shape[1]
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        margins_by_tree = {}
        while queue:
            cost, tree, node = heapq.heappop(queue)
            if node == 1:
                # One vectorized call per tree costs about the same as per-node calls down one path.
                margins_by_tree[tree] = (
                    np.vecdot(self.normals[tree], query) - self.offsets[tree]
                )
            margins = margins_by_tree[tree]
            while node < num_leaves:
                margin = margins.item(node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - num_leaves
            yield self.members[
                tree,
                leaf * num_points // num_leaves : (leaf + 1) * num_points // num_leaves,
            ]
