"""MinHash sketches and all-pairs similarity comparison for a bounded number of sets."""

from fractions import Fraction

import numpy as np

from depositcast.llm.kernels.ragged import Ragged

SKETCH_SIZE = 128
TOKEN_TYPE = np.dtype("<u2")

_COLUMNS_PER_BATCH = 2048


def compute_minhash_sketches(sets: Ragged, seed: int) -> np.ndarray:
    """Compute a MinHash sketch for each set of hashes.

    Each token is the low 16 bits of the set's minimum under one of 128 random permutations. The
    fraction of matching tokens between two sketches estimates the Jaccard similarity of their
    sets. An empty set gets an all-zero sketch.
    """
    hash_params = np.random.default_rng(seed).integers(
        2**32, size=(SKETCH_SIZE, 2), dtype=np.uint32
    )
    elements = sets.values.astype(np.uint32)
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(elements)
    sketches = np.zeros((len(is_nonempty), SKETCH_SIZE), TOKEN_TYPE)
    for i, (multiplier, increment) in enumerate(hash_params):
        np.multiply(elements, multiplier | 1, out=permuted)
        permuted += increment
        sketches[is_nonempty, i] = np.minimum.reduceat(permuted, starts).astype(
            TOKEN_TYPE
        )
    return sketches


def match_sketch_pairs(sketches: np.ndarray, min_matches: int) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs that agree in at least `min_matches` positions."""
    return (sketches[:, None] == sketches).sum(axis=2, dtype=np.uint8) >= min_matches


def match_jaccard_pairs(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose exact Jaccard similarity is at least `threshold`."""
    sizes = sets.lengths
    _, element_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    rows = sets.owners()[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]

    overlap = np.zeros((len(sizes), len(sizes)))
    n_columns = np.count_nonzero(frequencies > 1)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, n_columns - start)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap += incidence @ incidence.T
    # Test overlap / (a + b - overlap) >= p / q, cross-multiplied to keep the values integral.
    overlap *= threshold.numerator + threshold.denominator
    overlap -= threshold.numerator * sizes
    return overlap >= threshold.numerator * sizes[:, None]


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
