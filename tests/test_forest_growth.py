"""Tests comparing executor-side forest training with a brute-force split search and MLlib."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from depositcast.operators import learners
from depositcast.operators.forest_growth import grow_forest
from depositcast.operators.learners import (
    ForestSettings,
    fit_forest,
    prepare_training_data,
    forest_to_trees_df,
    with_forest_proba,
)
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.tree_splits import Splitter
from tests.builders import make_matrix_df, make_random_inputs
from tests.comparing import pairwise_auc


def make_noisy_matrix_df(spark, num_rows: int, seed: int):
    inputs = make_random_inputs(num_rows, seed)
    positive_proba = 1 / (1 + np.exp(2 - 1.5 * inputs[:, 2] - inputs[:, 4]))
    return make_matrix_df(
        spark, inputs, np.random.default_rng(seed + 1).random(num_rows) < positive_proba
    )


@pytest.mark.parametrize(("max_depth", "min_leaf_rows"), [(30, 1), (3, 1), (30, 20)])
def test_each_split_is_best_valid_split_among_candidate_features(
    max_depth, min_leaf_rows
):
    splitter = Splitter(
        np.array([9, 1, 2, 300, 2, 5]), 3, max_depth, min_leaf_rows, seed=1
    )
    rng = np.random.default_rng(3)
    rows = np.empty(200, splitter.row_type)
    rows["bins"] = rng.integers(0, splitter.widths, (200, 6))
    rows["counts"] = rng.permutation([[1, 0], [0, 1], [3, 1], [0, 2]] * 50)
    nodes = {node["number"]: node for node in splitter.subtree(7, 1, rows)}

    def compute_impurity(
        node_rows: np.ndarray, feature_index: int, split_bin: int
    ) -> float:
        child_counts = [
            node_rows["counts"][
                (node_rows["bins"][:, feature_index] > split_bin) == side
            ]
            for side in (0, 1)
        ]
        if min(counts.sum() for counts in child_counts) < min_leaf_rows:
            return np.inf
        return sum(counts.sum(axis=0).prod() / counts.sum() for counts in child_counts)

    def check_subtree(node_id: int, node_rows: np.ndarray, depth: int) -> None:
        node = nodes.pop(node_id)
        counts = node_rows["counts"].sum(axis=0)
        assert node["proba"] == counts[1] / counts.sum()
        (candidate_features,) = splitter.tried_slots(7, np.array([node_id]))
        min_impurity = min(
            compute_impurity(node_rows, i, split_bin)
            for i in candidate_features
            for split_bin in set(node_rows["bins"][:, i])
        )
        if depth == max_depth or min_impurity > counts.prod() / counts.sum() - 1e-9:
            assert node["slot"] == -1
            return
        assert compute_impurity(node_rows, node["slot"], node["bin"]) == pytest.approx(
            min_impurity
        )
        goes_right = node_rows["bins"][:, node["slot"]] > node["bin"]
        for side in (0, 1):
            check_subtree(2 * node_id + side, node_rows[goes_right == side], depth + 1)

    check_subtree(1, rows, 0)
    assert not nodes


def test_trees_are_independent_of_max_task_rows(spark, spread_out):
    training_data = prepare_training_data(make_noisy_matrix_df(spark, 12_000, seed=1))
    params = {
        "max_depth": 30,
        "min_leaf_rows": 1,
        "inputs_per_split": 4,
        "max_bins": 64,
        "seed": 5,
    }
    single_block_trees, multi_block_trees = (
        sorted(
            grow_forest(
                training_data, MODEL_INPUTS, trees=3, max_task_rows=max_rows, **params
            ).collect()
        )
        for max_rows in (12_000, 3_500)
    )
    assert single_block_trees == multi_block_trees
    assert len({len(tree.nodes) for tree in single_block_trees}) == 3


def test_large_forest_bypasses_mllib_and_produces_similar_scores(spark, monkeypatch):
    training_data = prepare_training_data(make_noisy_matrix_df(spark, 13_000, seed=3))
    settings = ForestSettings(max_depth=7)
    with mock.patch.object(RandomForestClassifier, "fit", side_effect=AssertionError):
        forest = fit_forest(training_data, settings)
    assert forest_to_trees_df(spark, forest, "m").count() == settings.trees

    monkeypatch.setattr(learners, "MAX_MLLIB_TREE_ROWS", np.inf)
    scores = with_forest_proba(
        make_noisy_matrix_df(spark, 3_000, seed=5), forest, "grown"
    )
    scores = with_forest_proba(
        scores, fit_forest(training_data, settings), "mllib"
    ).toPandas()
    assert (scores.grown - scores.mllib).abs().mean() < 0.02
    aucs = [pairwise_auc(scores[name], scores.label) for name in ("grown", "mllib")]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.01)
