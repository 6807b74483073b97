"""A forest of random-projection trees over one shard of vectors, held in a task's memory.

Based on Dasgupta and Freund, "Random projection trees and low dimensional manifolds" (2008).
"""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges

_TUNING_QUERIES = 48


@dataclass(frozen=True)
class ForestShape:
    """Size parameters for a shard's forest and its target recall at ``tuned_for`` neighbours."""

    trees: int = 16
    leaf_size: int = 64
    target_recall: float = 0.99
    tuned_for: int = 10


@dataclass(frozen=True)
class Forest:
    """Balanced trees over ``points``, the distinct vectors of a shard.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``. It splits its points at the median of their
    projections onto the line through two of them. ``order`` lists each tree's points in leaf order.
    The row ids for point ``p`` are ``ids[id_offsets[p] : id_offsets[p + 1]]``, in ascending order.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    order: np.ndarray
    leaves_to_visit: int

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, shape: ForestShape, seed: int
    ) -> "Forest":
        """Index all rows, then tune the number of leaves to search for the target recall."""
        points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        rng = np.random.default_rng(seed)
        depth = max(0, int(np.ceil(np.log2(len(points) / max(shape.leaf_size, 2)))))
        trees = [_build_tree(points, depth, rng) for _ in range(shape.trees)]
        forest = cls(
            points,
            ids[np.lexsort([ids, point_indices])],
            lengths_to_offsets(np.bincount(point_indices)),
            *map(np.stack, zip(*trees)),
            leaves_to_visit=0,
        )
        return replace(forest, leaves_to_visit=forest._leaves_needed(shape, rng))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def nearest(self, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the nearest rows in the lowest-cost leaves."""
        is_candidate = np.zeros(len(self.points), bool)
        leaves = self.leaves(query)
        for leaf in islice(leaves, int(self.leaves_to_visit)):
            is_candidate[leaf] = True
        while np.count_nonzero(is_candidate) < min(count, len(self.points)):
            is_candidate[next(leaves)] = True

        candidates = np.flatnonzero(is_candidate)
        distances = _distances(self.points[candidates], query)
        if len(candidates) > count:
            is_top_k = distances <= np.partition(distances, count - 1)[count - 1]
            candidates = candidates[is_top_k]
            distances = distances[is_top_k]
        starts = self.id_offsets[candidates]
        lengths = np.minimum(self.id_offsets[candidates + 1] - starts, count)
        ids = self.ids[concat_ranges(starts, lengths)]
        distances = np.repeat(distances, lengths)
        top_k = np.lexsort([ids, distances])[:count]
        return ids[top_k], distances[top_k]

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of every leaf in the forest, in best-first order.

        All trees share one priority queue. A branch's cost is the sum of squared distances from
        the query to the splitting hyperplanes crossed to reach it.
        """
        num_trees, num_splits = self.thresholds.shape
        size = len(self.points)
        queue = [(0.0, tree, 0) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_splits:
                margin = float(
                    self.directions[tree, node].dot(query) - self.thresholds[tree, node]
                )
                goes_right = margin > 0
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 2 - goes_right)
                )
                node = 2 * node + 1 + goes_right
            leaf = node - num_splits
            yield self.order[
                tree,
                leaf * size // (num_splits + 1) : (leaf + 1) * size // (num_splits + 1),
            ]

    def _leaves_needed(self, shape: ForestShape, rng: np.random.Generator) -> int:
        """Estimate the leaf visits needed for the target recall by querying sampled points."""
        visit_counts = []
        for point in rng.permutation(len(self.points))[:_TUNING_QUERIES]:
            query = self.points[point].astype(np.float64)
            is_missing = np.zeros(len(self.points), bool)
            neighbours = np.argsort(_distances(self.points, query))[
                1 : shape.tuned_for + 1
            ]
            is_missing[neighbours] = True
            expected_total = len(visit_counts) + len(neighbours)
            for num_visited, leaf in enumerate(self.leaves(query), 1):
                visit_counts += [num_visited] * np.count_nonzero(is_missing[leaf])
                is_missing[leaf] = False
                if len(visit_counts) == expected_total:
                    break
        required_leaves = np.quantile(
            visit_counts or [0], shape.target_recall, method="higher"
        )
        return max(int(required_leaves), shape.trees)


def _distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = points - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size, num_splits = len(points), 2**depth - 1
    directions = np.zeros((num_splits, points.shape[1]))
    thresholds = np.zeros(num_splits)
    order = np.arange(size, dtype=np.int32)
    for node, (u1, u2) in enumerate(rng.random((num_splits, 2))):
        level_width = 1 << ((node + 1).bit_length() - 1)
        position = node + 1 - level_width
        start, middle, stop = [
            (2 * position + i) * size // (2 * level_width) for i in range(3)
        ]
        node_points = points[order[start:stop]].astype(np.float64)
        first = int(u1 * len(node_points))
        second = (first + 1 + int(u2 * (len(node_points) - 1))) % len(node_points)
        direction = node_points[first] - node_points[second]
        direction /= np.abs(direction).max()
        directions[node] = direction / np.linalg.norm(direction)
        projections = node_points @ directions[node]
        sort_order = np.argsort(projections, kind="stable")
        order[start:stop] = order[start:stop][sort_order]
        thresholds[node] = projections[
            sort_order[middle - start - 1 : middle - start + 1]
        ].mean()
    return directions, thresholds, order
