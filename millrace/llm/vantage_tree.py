"""Exact Hamming distance search over 64-bit fingerprints using vantage-point trees.

Each node splits its points by their distance to a vantage point (Yianilos, 1993). By the triangle
inequality, that distance differs by at most ``max_distance`` for two points within ``max_distance``
of each other. Extending the inner side by ``max_distance`` beyond the radius therefore puts both
points of every close pair on the same side, so no comparisons across sides are needed.
"""

from collections.abc import Iterator

import numpy as np

_LEAF_POINTS = 256
_VANTAGE_TRIALS = 4

# A split is accepted only if at most this fraction of the pairwise comparisons remains.
_MAX_SPLIT_COST_RATIO = 0.85


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of the distinct points within ``max_distance``, by leaf. Pairs may repeat."""
    rng, stack = np.random.default_rng(0), [points]
    while stack:
        node = stack.pop()
        if len(node) > max(_LEAF_POINTS, 1 << max_distance):
            stack += _split_by_vantage_point(
                node, max_distance, rng
            ) or _split_by_bit_masks(node, max_distance)
            continue
        matches = np.flatnonzero(np.bitwise_count(node[:, None] ^ node) <= max_distance)
        left, right = np.divmod(matches, len(node))
        if len(matches) > len(node):
            yield node[left[left < right]], node[right[left < right]]


def label_components(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each point with the lowest index in its connected component. Points must be sorted."""
    parents = np.arange(len(points))
    for pairs in find_close_pairs(points, max_distance):
        left, right = np.searchsorted(points, pairs)
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            left, right = np.sort([left, right], axis=0)[:, left != right]
            parents[right] = left
    return _find_roots(parents, np.arange(len(points)))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _best_radius(distances: np.ndarray, max_distance: int) -> tuple[float, int]:
    """Return the lowest cost ratio (fraction of comparisons remaining) and its split radius."""
    cdf = np.cumsum(np.bincount(distances, minlength=65 + max_distance)) / len(
        distances
    )
    cost_ratios = cdf[max_distance:] ** 2 + (1 - cdf[:65]) ** 2
    return cost_ratios.min(), int(cost_ratios.argmin())


def _split_by_vantage_point(
    node: np.ndarray, max_distance: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return both sides of the first acceptable split, or an empty list if no trial finds one."""
    for _ in range(_VANTAGE_TRIALS):
        distances = np.bitwise_count(node ^ node[rng.integers(len(node))])
        cost_ratio, radius = _best_radius(distances, max_distance)
        if cost_ratio <= _MAX_SPLIT_COST_RATIO:
            return [node[distances <= radius + max_distance], node[distances > radius]]
    return []


def _split_by_bit_masks(node: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Split a cluster that is too dense for any radius to separate its points.

    The varying bits are divided into ``max_distance + 1`` masks, so every close pair matches under
    at least one.
    """
    varying_mask = int(np.bitwise_or.reduce(node ^ node[0]))
    bits = [1 << i for i in range(64) if varying_mask >> i & 1]
    buckets = []
    for mask_index in range(max_distance + 1):
        keys = node & np.uint64(sum(bits[mask_index :: max_distance + 1]))
        order = np.argsort(keys)
        buckets += np.split(node[order], np.flatnonzero(np.diff(keys[order])) + 1)
    return [bucket for bucket in buckets if len(bucket) > 1]
