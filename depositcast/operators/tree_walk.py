"""NumPy helpers for vectorised traversal of stored decision trees over a batch of users."""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class MalformedTreeError(ValueError):
    """Raised when a stored tree cannot be traversed from its root to a leaf with a probability."""


class FlatTrees(NamedTuple):
    """Trees concatenated into flat arrays, indexed by tree (`roots`, `depths`) or by node.

    `children[2 * node]` is the left child and the next entry is the right child. Leaves point to
    themselves, so all users in a batch can take the same number of steps.
    """

    roots: np.ndarray
    depths: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    proba: np.ndarray


def flatten_trees(trees: pa.Table, inputs: Sequence[str]) -> FlatTrees:
    """Convert rows of the trees table to flat arrays and validate every reachable node."""
    sizes = (
        pc.list_value_length(trees["nodes"]).fill_null(0).to_numpy().astype(np.int64)
    )
    roots = np.cumsum(sizes) - sizes
    tree_idx = np.repeat(np.arange(len(sizes)), sizes)
    nodes = pc.list_flatten(trees["nodes"])

    def get_field(name: str, fill_value: float) -> np.ndarray:
        return pc.struct_field(nodes, name).fill_null(fill_value).to_numpy()

    def raise_if_any(invalid_trees: np.ndarray, message: str) -> None:
        if invalid_trees.size:
            raise MalformedTreeError(
                f"tree {trees['tree_id'][invalid_trees[0]]} {message}"
            )

    feature = pc.struct_field(nodes, "feature")
    is_leaf = feature.is_null().to_numpy()
    slot = pc.index_in(feature, pa.array(inputs, feature.type)).fill_null(-1).to_numpy()
    threshold = get_field("threshold", np.nan)
    proba = get_field("proba", np.nan)
    local_children = np.column_stack(
        [get_field("left_node", -1), get_field("right_node", -1)]
    )
    children = np.where(
        is_leaf[:, None],
        np.arange(len(tree_idx))[:, None],
        local_children + roots[tree_idx, None],
    )
    error_masks = {
        "has a leaf without a probability": is_leaf & ~((proba >= 0) & (proba <= 1)),
        "splits on something that is no model input": ~is_leaf & (slot < 0),
        "has a split without a threshold": ~is_leaf & np.isnan(threshold),
        "points to a node that it does not have": ~is_leaf
        & ((local_children < 0) | (local_children >= sizes[tree_idx, None])).any(
            axis=1
        ),
    }

    raise_if_any(np.flatnonzero(sizes == 0), "has no nodes")
    depths = np.zeros(len(sizes), dtype=np.int64)
    frontier = roots
    while frontier.size:
        for message, is_invalid in error_masks.items():
            raise_if_any(tree_idx[frontier[is_invalid[frontier]]], message)
        split_nodes = frontier[~is_leaf[frontier]]
        depths[tree_idx[split_nodes]] += 1
        raise_if_any(np.flatnonzero(depths >= sizes), "has a cycle")
        frontier = np.unique(children[split_nodes])
    slot = slot.clip(0).astype(np.int64)
    return FlatTrees(roots, depths, slot, threshold, children.ravel(), proba)


def sum_reached_probas(trees: FlatTrees, users: np.ndarray) -> np.ndarray:
    """Sum each user's leaf probabilities over all trees and return them as a column vector."""
    feature_values = np.ascontiguousarray(users.T)
    sums = np.zeros(len(users))
    for root, depth in zip(trees.roots, trees.depths):
        (leaves,) = deque(_traverse_tree(trees, feature_values, root, depth), maxlen=1)
        sums += _take_unchecked(trees.proba, leaves)
    return sums[:, None]


def sum_credits(trees: FlatTrees, users: np.ndarray) -> np.ndarray:
    """Return each user's feature contributions: the total change in `proba` across the splits on
    each feature."""
    feature_values = np.ascontiguousarray(users.T)
    contributions = np.zeros(feature_values.shape)
    user_idx = np.arange(len(users))
    for root, depth in zip(trees.roots, trees.depths):
        for parents, nodes in pairwise(
            _traverse_tree(trees, feature_values, root, depth)
        ):
            delta = _take_unchecked(trees.proba, nodes) - _take_unchecked(
                trees.proba, parents
            )
            np.add.at(
                contributions.ravel(),
                _take_unchecked(trees.slot, parents) * len(users) + user_idx,
                delta,
            )
    if np.isnan(contributions).any():
        raise MalformedTreeError(
            "scores can only be explained if every node has a probability"
        )
    return contributions.T


def _traverse_tree(
    trees: FlatTrees, feature_values: np.ndarray, root: int, depth: int
) -> Iterator[np.ndarray]:
    """Yield every user's current node at each level, starting with the root."""
    n_users = feature_values.shape[1]
    user_idx = np.arange(n_users)
    nodes = np.full(n_users, root)
    yield nodes
    for _ in range(depth):
        values = _take_unchecked(
            feature_values, _take_unchecked(trees.slot, nodes) * n_users + user_idx
        )
        nodes = _take_unchecked(
            trees.children,
            nodes + nodes + (values > _take_unchecked(trees.threshold, nodes)),
        )
        yield nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values without bounds checking. `flatten_trees` has already validated the indices, and
    "wrap" mode is twice as fast as the default."""
    return values.take(indices, mode="wrap")
