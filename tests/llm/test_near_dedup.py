from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from depositcast.llm import near_dedup
from depositcast.llm.chosen_path import ChosenPathSearch
from depositcast.llm.kernels.ragged import Ragged
from depositcast.llm.kernels.similarity import compute_minhash_sketches
from depositcast.llm.near_dedup import NearDedupSettings, find_near_duplicates
from depositcast.operators import skew
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


ROWS = [
    # Variants of one text at varying similarity; a chain with disjoint ends; a shared passage.
    *[
        (n, replace_random_words(generate_text(0, 250), 1 + n % 6, n))
        for n in range(120)
    ],
    *[
        (200 + n * 7 % 30, make_numbered_words("chain", 6 * n, 6 * n + 100))
        for n in range(30)
    ],
    *[
        (300 + n, f"{generate_text(1, 70)} {generate_text(300 + n, 30)}")
        for n in range(90)
    ],
    # One pair exactly at the Jaccard threshold, and one pair a single shingle below it.
    (400, make_numbered_words("at", 0, 104)),
    (401, make_numbered_words("AT", 0, 89)),
    (402, make_numbered_words("below", 0, 104)),
    (403, make_numbered_words("below", 0, 88)),
    (404, "Two words"),
    (405, "two\n WORDS"),
    (None, "two words"),
    (406, "two words more"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_components(rows) -> Counter:
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    labels = np.arange(len(rows))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 85 * (
            len(a) + len(b) - overlap
        ):
            labels[labels == labels[j]] = labels[i]
    results = Counter()
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [rows[member][0] for member in np.flatnonzero(labels == label)]
        results[
            doc_id,
            len(shingles),
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    return results


def actual_components(spark, rows, settings) -> Counter:
    components_df = find_near_duplicates(make_documents_df(spark, rows), settings)
    return Counter(
        sorted_rows(components_df, "doc_id", "n_shingles", "component_id", "group_size")
    )


def test_components_match_brute_force_with_deep_trees_and_small_blocks(spark):
    settings = NearDedupSettings(
        ChosenPathSearch(0.85, leaf_size=8), block_shingles=20_000
    )
    assert actual_components(spark, ROWS, settings) == reference_components(ROWS)


def test_components_match_brute_force_with_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    settings = NearDedupSettings(ChosenPathSearch(0.85))
    assert actual_components(spark, ROWS, settings) == reference_components(ROWS)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of shingle sets in each compared tile."""
    sizes = []
    original_link_tiles = near_dedup._link_tiles

    def link_tiles_spy(tiled_df, settings):
        sizes.extend(
            row["count"] for row in tiled_df.groupBy("pivot", "tile").count().collect()
        )
        return original_link_tiles(tiled_df, settings)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    return sizes


def test_long_revision_chain_needs_few_tile_assignments_per_document(spark, tile_sizes):
    # Every 100th consecutive pair is below the similarity threshold but is still a candidate pair.
    starts = [6 * n + 3 * (n // 100) for n in range(1200)]
    rows = [
        (n, make_numbered_words("chain", start, start + 100))
        for n, start in enumerate(starts)
    ]
    settings = NearDedupSettings(ChosenPathSearch(0.85), block_shingles=20_000)
    expected = Counter((n, 96, n // 100 * 100, 100) for n in range(1200))
    assert actual_components(spark, rows, settings) == expected
    assert sum(tile_sizes) < 25 * len(rows)


def test_dense_cluster_is_split_across_tiles_and_compared_in_one_pass(
    spark, tile_sizes
):
    rows = [(n, replace_random_words(generate_text(0, 300), 1, n)) for n in range(1500)]
    components_df = find_near_duplicates(make_documents_df(spark, rows))
    assert set(sorted_rows(components_df, "component_id", "group_size")) == {(0, 1500)}
    assert max(tile_sizes) < 350 and sum(tile_sizes) < 1520


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_pairs_at_threshold_share_a_node_and_unrelated_sets_do_not(threshold):
    search = ChosenPathSearch(threshold)
    n_pairs = 3000
    elements = np.random.default_rng(1).integers(
        2**63, size=(n_pairs, 200), dtype=np.uint64
    )
    size = round(100 + 100 * threshold)
    sketches, nodes = [], []
    for side in (elements[:, :size], elements[:, -size:]):
        sketches.append(
            compute_minhash_sketches(
                Ragged.from_lengths(side.ravel(), [size] * n_pairs), 0
            )
        )
        roots = np.zeros(n_pairs, np.uint64), np.arange(n_pairs)
        nodes.append(set(zip(*search.descend(*roots, sketches[-1], search.trees))))
    assert len({pair for _, pair in nodes[0] & nodes[1]}) == n_pairs
    assert ((sketches[0] == sketches[1]).sum(axis=1) >= search.fewest_agreeing).all()
    assert len({node for node, _ in nodes[0]}) == len(nodes[0])


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathSearch(1.0).trees
        == 1
        < ChosenPathSearch(0.85, recall=0.9).trees
        < ChosenPathSearch(0.85).trees
    )
    with pytest.raises(ValueError):
        ChosenPathSearch(0.85, recall=1)
