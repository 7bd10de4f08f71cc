"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

By the triangle inequality, two points within ``radius`` of each other differ by at most ``radius`` in their
distance to any vantage point. ``ShardTree`` uses this to partition points across tasks, and
``find_pairs_within_radius`` uses it to prune the search within a task.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FINGERPRINT_BITS = 64
_LEAF_POINTS, _QUERY_BLOCK = 128, 2048
_VANTAGE_TRIALS = 4
_MAX_CHILD_FRACTION = 0.8


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between unsigned fingerprints."""
    return np.bitwise_count(left ^ right).view(np.int8)


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs ``i < j`` of all points within ``radius`` of each other, in blocks of bounded size.

    All points traverse the tree as one batch of queries. A query visits a subtree only if its distance to the
    vantage point is within ``radius`` of that subtree's distance range.
    """
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(points))
    stack = [(all_indices, all_indices)]
    while stack:
        members, queries = stack.pop()
        if len(members) <= _LEAF_POINTS:
            for block in np.split(
                queries, range(_QUERY_BLOCK, len(queries), _QUERY_BLOCK)
            ):
                matches = np.flatnonzero(
                    hamming_distance(points[block, None], points[members]) <= radius
                )
                left = block[matches // len(members)]
                right = members[matches % len(members)]
                yield left[left < right], right[left < right]
            continue
        vantage = points[rng.choice(members)]
        member_dist = hamming_distance(points[members], vantage)
        query_dist = hamming_distance(points[queries], vantage)
        for half in np.array_split(np.argsort(member_dist, kind="stable"), 2):
            in_range = (query_dist >= int(member_dist[half[0]]) - radius) & (
                query_dist <= int(member_dist[half[-1]]) + radius
            )
            stack.append((members[half], queries[in_range]))


def _find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """Return the sampled vantage point and limit that minimize the larger child, or None if it stays too large."""
    random_points = rng.integers(0, 1 << _FINGERPRINT_BITS, _VANTAGE_TRIALS, np.uint64)
    vantages = np.concatenate([rng.choice(points, _VANTAGE_TRIALS), random_points])
    cumulative_counts = np.cumsum(
        [
            np.bincount(
                hamming_distance(points, vantage),
                minlength=_FINGERPRINT_BITS + radius + 1,
            )
            for vantage in vantages
        ],
        axis=1,
    )
    max_child_sizes = np.maximum(
        cumulative_counts[:, radius:],
        len(points) - cumulative_counts[:, : _FINGERPRINT_BITS + 1],
    )
    trial, limit = np.unravel_index(max_child_sizes.argmin(), max_child_sizes.shape)
    return (
        (vantages[trial], int(limit))
        if max_child_sizes.min() <= _MAX_CHILD_FRACTION * len(points)
        else None
    )


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, whose leaves are shards that overlap at their boundaries.

    Points farther than a node's ``limit`` go to its outer child, and those within ``limit + radius`` to its inner
    child, so every pair within ``radius`` shares at least one leaf. ``inner`` holds the inner child's index, or 0
    for a leaf; the outer child is at ``inner + 1``.
    """

    radius: int
    vantage: np.ndarray
    limit: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, points_per_leaf: int, radius: int) -> "ShardTree":
        """Build the tree from a sample. The sample affects shard balance, but never which pairs are found."""
        rng = np.random.default_rng(0)
        queue = deque([sample])
        nodes = []
        while queue:
            points = queue.popleft()
            split = (
                _find_best_split(points, radius, rng)
                if len(points) > points_per_leaf
                else None
            )
            if split is None:
                nodes.append((0, 0, 0))
                continue
            vantage, limit = split
            nodes.append((vantage, limit, len(nodes) + len(queue) + 1))
            distance = hamming_distance(points, vantage)
            queue += [points[distance <= limit + radius], points[distance > limit]]
        vantages, limits, inner = zip(*nodes)
        return cls(
            radius, np.array(vantages, np.uint64), np.array(limits), np.array(inner)
        )

    def deal(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Assign each point to one or more shards, yielding (point indices, shard IDs) for each tree level."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        while len(indices):
            is_leaf = self.inner[nodes] == 0
            yield indices[is_leaf], nodes[is_leaf]
            indices = indices[~is_leaf]
            nodes = nodes[~is_leaf]
            margin = (
                hamming_distance(points[indices], self.vantage[nodes])
                - self.limit[nodes]
            )
            is_inner = margin <= self.radius
            is_outer = margin > 0
            indices = np.concatenate([indices[is_inner], indices[is_outer]])
            nodes = np.concatenate(
                [self.inner[nodes[is_inner]], self.inner[nodes[is_outer]] + 1]
            )
