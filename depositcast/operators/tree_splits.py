"""NumPy helpers that find the best Gini splits for a block of binned rows.

Node IDs use binary heap indexing: the root is 1, and the children of `n` are `2n` and `2n + 1`.
"""

from typing import NamedTuple

import numpy as np

# `slot` is the index of the split feature, or -1 for a leaf. A row goes left if its bin for that
# feature is at most `bin`.
NODE_DTYPE = np.dtype(
    [("number", np.int64), ("slot", np.int32), ("bin", np.int32), ("proba", float)]
)


class Splitter(NamedTuple):
    """Tree hyperparameters and split search. `widths` holds the number of bins per feature."""

    widths: np.ndarray
    inputs_per_split: int
    max_depth: int
    min_leaf_rows: int
    seed: int

    @property
    def row_type(self) -> np.dtype:
        """The dtype of a binned row: one bin index per feature and one row count per label."""
        bin_dtype = np.min_scalar_type(self.widths.max() - 1)
        return np.dtype(
            [("bins", bin_dtype, self.widths.shape), ("counts", np.uint32, (2,))]
        )

    def tried_slots(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features, with the same result in every task."""
        keys = np.random.SeedSequence([self.seed, tree_id]).generate_state(
            len(self.widths), np.uint64
        )
        hashes = node_ids.astype(np.uint64)[:, None] ^ keys
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 30)) * np.uint64(multiplier)
        return np.argsort(hashes, axis=1)[:, : self.inputs_per_split]

    def histogram(
        self, slots: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Count rows by node, candidate feature and bin, as one flattened histogram per label.

        `node_idx` maps each row to its node. Histograms from separate blocks can be summed.
        """
        widths = self.widths[slots]
        offsets = widths.cumsum().reshape(slots.shape) - widths
        bins = rows["bins"].ravel()
        row_offsets = np.arange(len(rows)) * len(self.widths)
        indices = slots.take(node_idx, axis=0)
        indices += row_offsets[:, None]
        bin_values = bins.take(indices)
        hist_idx = offsets.take(node_idx, axis=0, out=indices, mode="clip")
        hist_idx += bin_values
        hist = np.zeros((2, widths.sum()), np.int64)
        for label_hist, counts in zip(hist, rows["counts"].T):
            np.add.at(
                label_hist,
                hist_idx.ravel(),
                counts.astype(np.int64).repeat(slots.shape[1]),
            )
        return hist

    def choose(
        self, node_ids: np.ndarray, slots: np.ndarray, histogram: np.ndarray
    ) -> np.ndarray:
        """Return each node with its best valid split, or as a leaf if none reduces impurity."""
        # Most bins of a small node are empty, so only evaluate the non-empty ones.
        all_widths = self.widths[slots].ravel()
        nonempty = np.flatnonzero(histogram.any(axis=0))
        bin_offsets = all_widths.cumsum() - all_widths
        histogram = histogram.take(nonempty, axis=1)
        starts = np.searchsorted(nonempty, bin_offsets)
        widths = np.diff(starts, append=len(nonempty))
        candidate_idx = np.repeat(np.arange(widths.size), widths)
        node_idx = candidate_idx // slots.shape[1]
        node_starts = starts[:: slots.shape[1]]
        cum_counts = histogram.cumsum(axis=1, dtype=float)
        left = cum_counts - np.repeat(
            cum_counts[:, starts] - histogram[:, starts], widths, axis=1
        )
        right = np.repeat(left[:, starts + widths - 1], widths, axis=1) - left
        n_left = left.sum(axis=0)
        n_right = right.sum(axis=0)

        # Within a node, this is proportional to the decrease in Gini impurity.
        gain = np.square(left[1] * n_right - right[1] * n_left) / (
            n_left * n_right
        ).clip(1)
        gain[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_starts)[node_idx]
        )
        best = max_gain_idx[np.searchsorted(max_gain_idx, node_starts)]

        nodes = np.empty(len(node_ids), NODE_DTYPE)
        is_split = (gain[best] > 0) & (node_ids < 2**self.max_depth)
        nodes["number"], nodes["bin"] = (
            node_ids,
            nonempty[best] - bin_offsets[candidate_idx[best]],
        )
        nodes["slot"] = np.where(is_split, slots.ravel()[candidate_idx[best]], -1)
        nodes["proba"] = (left[1, best] + right[1, best]) / (
            n_left[best] + n_right[best]
        )
        return nodes

    def subtree(self, tree_id: int, root_id: int, rows: np.ndarray) -> np.ndarray:
        """Build the subtree rooted at `root_id`. `rows` must hold every row that reaches it."""
        node_ids = np.array([root_id])
        node_idx = np.zeros(len(rows), np.int64)
        levels = []
        while node_ids.size:
            slots = self.tried_slots(tree_id, node_ids)
            nodes = self.choose(node_ids, slots, self.histogram(slots, rows, node_idx))
            levels.append(nodes)
            is_split = nodes["slot"] >= 0
            active_idx = np.flatnonzero(is_split.take(node_idx))
            rows = rows.take(active_idx)
            node_idx = node_idx.take(active_idx)
            bin_values = rows["bins"][
                np.arange(len(rows)), nodes["slot"].take(node_idx)
            ]
            node_idx = (2 * is_split.cumsum() - 2).take(node_idx) + (
                bin_values > nodes["bin"].take(node_idx)
            )
            node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        return np.concatenate(levels)


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between distinct values. If that would exceed `max_bins` bins, keep
    only those closest to evenly spaced quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return edges
    quantile_ranks = np.arange(1, max_bins) * len(values) / max_bins
    nearest_idx = np.interp(
        quantile_ranks, counts.cumsum()[:-1], np.arange(len(edges))
    ).round()
    return edges[np.unique(nearest_idx.astype(np.int64))]


def prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Sort a whole tree by node ID and merge sibling leaves of the same class, as MLlib does."""
    nodes = nodes[np.argsort(nodes["number"])]
    node_ids = nodes["number"].copy()
    slots = nodes["slot"]
    prediction = nodes["proba"] > 0.5
    keep_mask = np.ones(len(nodes), bool)
    for depth in reversed(range(int(node_ids[-1]).bit_length())):
        parents = np.flatnonzero((node_ids >> depth == 1) & (slots >= 0))
        left = np.searchsorted(node_ids, 2 * node_ids[parents])
        can_merge = (
            (slots[left] < 0)
            & (slots[left + 1] < 0)
            & (prediction[left] == prediction[left + 1])
        )
        slots[parents[can_merge]] = -1
        keep_mask[left[can_merge]] = keep_mask[left[can_merge] + 1] = False
    return nodes[keep_mask]
