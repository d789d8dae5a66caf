"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

A node routes points within `threshold` of its vantage point to the inner child and the rest to the
outer child. By the triangle inequality, two points at most `radius` apart differ by at most `radius`
in their distance to the vantage point. Replicating the points up to `radius` beyond the boundary to
the inner child therefore co-locates every close pair, so the subtrees can be searched independently.

At radius 4 this replicates a third of the points, and the overhead compounds at each level. To limit
it, each tree measures distance on a disjoint subset of the bits, with a radius of at most 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1

# Maximum leaf size for brute-force comparison, and distance matrix cells per block for larger, unsplittable sets.
_LEAF_POINTS = 256
_BLOCK_CELLS = 1 << 20

# Candidate vantage points per node, and the minimum fraction of comparisons that a split must eliminate.
_VANTAGE_TRIALS = 4
_MIN_SPLIT_GAIN = 0.1


class Metric(NamedTuple):
    """Hamming distance on the bits in `mask`. Pairs within `radius` must be co-located."""

    mask: int
    radius: int


class Node(NamedTuple):
    vantage: int
    mask: int
    threshold: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer child. The fields may be arrays, with one node per point."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.threshold + self.radius, distances > self.threshold


def tree_metrics(max_distance: int) -> list[tuple[Metric, Metric]]:
    """Return each tree's split metrics: its own bit subset, then the full fingerprint as a fallback.

    A pair that exceeds the radius in every subset differs in more than `max_distance` bits in total,
    so every close pair is co-located in at least one tree.
    """
    num_trees = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree, 64, num_trees)) for tree in range(num_trees)
    ]
    radii = [1] * (num_trees - 1) + [max_distance % 2]
    return [
        (Metric(mask, radius), Metric(_ALL_BITS, max_distance))
        for mask, radius in zip(masks, radii)
    ]


def choose_split(points: np.ndarray, metrics: tuple[Metric, ...]) -> Node | None:
    """Return the best split for the first vantage point with enough gain, or None if the points are too dense."""
    candidates = points[:: -(-len(points) // _VANTAGE_TRIALS)].tolist()
    for mask, radius in metrics:
        for vantage in candidates:
            cum_counts = np.cumsum(
                np.bincount(
                    np.bitwise_count((points ^ vantage) & mask), minlength=65 + radius
                )
            )
            costs = (cum_counts[radius:] / len(points)) ** 2 + (
                1 - cum_counts[:65] / len(points)
            ) ** 2
            if costs.min() <= 1 - _MIN_SPLIT_GAIN:
                return Node(vantage, mask, int(costs.argmin()), radius)
    return None


def find_close_pairs(
    points: np.ndarray, metrics: tuple[Metric, ...], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs within `max_distance`, including all that are close under every metric."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        subset = points[indices]
        if len(subset) > _LEAF_POINTS and (node := choose_split(subset, metrics)):
            stack += [indices[side] for side in node.sides(subset)]
            continue
        block_rows = max(_BLOCK_CELLS // max(len(subset), 1), 1)
        for start in range(0, len(subset), block_rows):
            rows, columns = np.nonzero(
                np.bitwise_count(
                    subset[start : start + block_rows, None] ^ subset[start:]
                )
                <= max_distance
            )
            yield indices[start + np.stack([rows, columns])[:, rows < columns]]


def find_component_roots(
    points: np.ndarray, metrics: tuple[Metric, ...], max_distance: int
) -> np.ndarray:
    """Return the lowest index in each point's connected component. Pairs are merged in batches to bound memory."""
    roots = np.arange(len(points))
    buffer = []
    num_buffered = 0
    for pairs in find_close_pairs(points, metrics, max_distance):
        buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= len(points):
            roots = _merge_components(roots, np.hstack(buffer))
            buffer = []
            num_buffered = 0
    return _merge_components(roots, np.hstack(buffer)) if buffer else roots


def _merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := roots[pairs][:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class ShardMap:
    """The top levels of a tree, fitted on a sample. Its leaves define shards that tasks search independently.

    The sample only affects load balancing: any tree co-locates all close pairs.
    An oversized leaf that is too dense to split is hash-partitioned into tiles, with one shard per tile pair.
    """

    def __init__(
        self, sample: np.ndarray, metrics: tuple[Metric, ...], leaf_samples: int
    ):
        fields = []
        children = []
        tile_counts = []
        partitions = [sample]
        for node_id, points in enumerate(partitions):
            node = choose_split(points, metrics) if len(points) > leaf_samples else None
            fields.append(node or Node(0, 0, 0, 0))
            children.append(len(partitions) if node else 0)
            tile_counts.append(max(-(-len(points) // leaf_samples), 2))
            partitions[node_id] = None
            if node:
                partitions += [points[side] for side in node.sides(points)]
        self._fields = np.array(fields, np.uint64).T
        self._inner_child = np.array(children)
        self._tiles = np.array(tile_counts)

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (leaf, tile pair, point), with one entry for each shard that a point belongs to."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self._inner_child[nodes] == 0
            yield from self._deal(nodes[is_leaf], points[is_leaf])
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            is_inner, is_outer = Node(*self._fields[:, nodes]).sides(points)
            children = self._inner_child[nodes]
            nodes = np.concatenate([children[is_inner], children[is_outer] + 1])
            points = np.concatenate([points[is_inner], points[is_outer]])

    def _deal(
        self, leaves: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        offset = 1
        while len(points):
            tile_counts = self._tiles[leaves]
            # Fibonacci hashing spreads out points that differ in only a few bits.
            tile = (points * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(
                np.int64
            ) * tile_counts >> 31
            other_tile = (tile + offset) % tile_counts
            yield leaves, np.minimum(tile, other_tile) * tile_counts + np.maximum(
                tile, other_tile
            ), points
            offset += 1
            leaves = leaves[tile_counts > offset]
            points = points[tile_counts > offset]
