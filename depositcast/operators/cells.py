"""NumPy helpers for nearest neighbour search: k-d tree partitioning and distance computation."""

from typing import NamedTuple

import numpy as np

_QUERY_BLOCK_SIZE = 64


class KDTree(NamedTuple):
    """An array-backed k-d tree, with parents stored before children. Its leaves are called cells.

    Node `i` routes a point to `left[i]` if its coordinate on `axis[i]` is at most `cut[i]`, and to
    `left[i] + 1` otherwise. Leaves have `left` -1. `low` and `high` hold each node's bounding box.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def build_kd_tree(sample: np.ndarray, leaf_size: int) -> KDTree:
    """Split on the highest-variance axis until each leaf has at most `leaf_size` points or only duplicates."""
    node_points, nodes = [sample], []
    for points in node_points:
        if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
            nodes.append((0, 0.0, -1))
            continue
        axis = np.argmax(np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1))
        values = points[:, axis]
        split_value = np.clip(
            values.mean(), values.min(), np.nextafter(values.max(), -np.inf)
        )
        nodes.append((axis, split_value, len(node_points)))
        node_points += [points[values <= split_value], points[values > split_value]]
    return KDTree(*map(np.array, zip(*nodes)))


def with_bounding_boxes(
    tree: KDTree, leaves: np.ndarray, leaf_lows: np.ndarray, leaf_highs: np.ndarray
) -> KDTree:
    """Return the tree with a bounding box for every node, computed bottom-up from the leaf boxes."""
    low = np.full((len(tree.left), leaf_lows.shape[1]), np.inf)
    high = -low
    low[leaves], high[leaves] = leaf_lows, leaf_highs
    for node in np.flatnonzero(tree.left >= 0)[::-1]:
        children = slice(tree.left[node], tree.left[node] + 2)
        low[node], high[node] = low[children].min(axis=0), high[children].max(axis=0)
    return tree._replace(low=low, high=high)


def assign_cells(tree: KDTree, points: np.ndarray) -> np.ndarray:
    """Return the index of the leaf cell containing each point."""
    node_ids = np.zeros(len(points), dtype=np.int64)
    while (active := np.flatnonzero(tree.left[node_ids] >= 0)).size:
        parents = node_ids[active]
        node_ids[active] = tree.left[parents] + (
            points[active, tree.axis[parents]] > tree.cut[parents]
        )
    return node_ids


def find_cells_within_radius(
    tree: KDTree, points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (point index, cell) pairs where the cell's bounding box is within the point's radius."""
    point_ids = np.arange(len(points))
    node_ids = np.zeros(len(points), dtype=np.int64)
    matches = [(point_ids[:0], node_ids[:0])]
    while point_ids.size:
        delta = points[point_ids] - np.clip(
            points[point_ids], tree.low[node_ids], tree.high[node_ids]
        )
        in_radius = np.sqrt((delta * delta).sum(axis=1)) <= radii[point_ids]
        is_leaf = tree.left[node_ids] < 0
        matches.append((point_ids[in_radius & is_leaf], node_ids[in_radius & is_leaf]))
        point_ids = point_ids[in_radius & ~is_leaf]
        left = tree.left[node_ids[in_radius & ~is_leaf]]
        point_ids = np.concatenate([point_ids, point_ids])
        node_ids = np.concatenate([left, left + 1])
    return tuple(map(np.concatenate, zip(*matches)))


def find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each query's `k` nearest targets, unsorted.

    Squared differences are computed directly. The faster matrix product approach loses precision on
    small distances, and identical points must have a distance of exactly 0.
    """
    k = min(k, len(targets))
    is_varying = np.ptp(targets, axis=0) > 0
    columns = np.ascontiguousarray(targets[:, is_varying].T)
    indexes = np.empty((len(queries), k), dtype=np.int64)
    for start in range(0, len(queries), _QUERY_BLOCK_SIZE):
        block = queries[start : start + _QUERY_BLOCK_SIZE, is_varying]
        squared_distances = np.zeros((len(block), len(targets)))
        for axis, column in enumerate(columns):
            squared_distances += np.square(block[:, axis, None] - column)
        indexes[start : start + _QUERY_BLOCK_SIZE] = np.argpartition(
            squared_distances, k - 1
        )[:, :k]
    return indexes, np.sqrt(np.square(queries[:, None] - targets[indexes]).sum(axis=2))
