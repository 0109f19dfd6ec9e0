"""Tests comparing stored-tree scoring with a row-by-row reference traversal."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from depositcast import schemas
from depositcast.operators import forest_scoring
from depositcast.operators.forest_scoring import (
    cross_join_models,
    compute_top_contributions,
    with_proba,
)
from depositcast.operators.importance import compute_permutation_importance
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.tree_walk import (
    MalformedTreeError,
    flatten_trees,
    sum_reached_probas,
)
from depositcast.queries import modelling
from depositcast.sources.inputs import InputTables
from tests.builders import leaf, make_matrix_df, make_random_inputs, split, table
from tests.comparing import assert_tables_equal, pairwise_auc, sorted_rows
from tests.odd_tables import make_random_tree

INPUTS = make_random_inputs(120, seed=9)
FORESTS = {
    model: [
        make_random_tree(random.Random(f"{model}{depth}"), depth) for depth in depths
    ]
    for model, depths in {"a": (0, 3, 7), "b": (5, 6, 1, 2, 8)}.items()
}


def reference_forest_proba(
    forest: list[list[dict]], features: np.ndarray, max_depth: float = math.inf
) -> float:
    total = 0.0
    for nodes in forest:
        node, depth = nodes[0], 0
        while "feature" in node and depth < max_depth:
            goes_left = (
                features[MODEL_INPUTS.index(node["feature"])] <= node["threshold"]
            )
            node = nodes[node["left_node" if goes_left else "right_node"]]
            depth = depth + 1
        total += node["proba"]
    return total / len(forest)


def make_trees_df(spark, forests: dict):
    trees = [(model, nodes) for model, forest in forests.items() for nodes in forest]
    return table(spark, [(-i, *tree) for i, tree in enumerate(trees)], schemas.TREES)


@pytest.fixture
def users(spark):
    return make_matrix_df(spark, INPUTS, [0, 1] * 60)


@pytest.mark.parametrize("max_nodes", [1, 100, 10**6])
def test_scores_are_independent_of_broadcast_size(spark, spread_out, users, max_nodes):
    user_models_df = cross_join_models(users, ["a", "b", "no-trees"])
    scored_df = with_proba(
        user_models_df, make_trees_df(spark, FORESTS), max_nodes=max_nodes
    )
    assert [
        proba for *_, proba in sorted_rows(scored_df, "model", "user_id", "proba")
    ] == [
        reference_forest_proba(forest, features)
        for forest in FORESTS.values()
        for features in INPUTS
    ]


def test_large_forests_are_scored_without_collecting_to_driver(
    spark, spread_out, monkeypatch, users
):
    trees_df = make_trees_df(spark, FORESTS)
    duplicated_df = users.union(users)
    expected_df = compute_top_contributions(
        cross_join_models(users, ["b"]), trees_df, count=17
    ).drop("reason_rank")
    monkeypatch.delattr(forest_scoring, "_fetch")
    monkeypatch.setattr(forest_scoring, "_POINTS_PER_BLOCK", 50)
    scored_df = with_proba(
        cross_join_models(duplicated_df, ["b"]), trees_df, max_nodes=20
    )
    assert scored_df.columns == [*users.columns, "model", "proba"]
    assert [proba for _, proba in sorted_rows(scored_df, "user_id", "proba")] == [
        reference_forest_proba(FORESTS["b"], features)
        for features in INPUTS.repeat(2, axis=0)
    ]
    assert (
        with_proba(
            cross_join_models(users, ["no-trees"]), trees_df, max_nodes=20
        ).collect()
        == []
    )

    monkeypatch.setattr(forest_scoring, "MAX_BROADCAST_NODES", 20)
    actual_df = compute_top_contributions(
        cross_join_models(users, ["b"]), trees_df, count=17
    ).drop("reason_rank")
    assert_tables_equal(actual_df, expected_df)


def test_contributions_sum_to_score_minus_mean_root_proba(spark, users):
    contributions_df = compute_top_contributions(
        cross_join_models(users, ["b"]), make_trees_df(spark, FORESTS), count=17
    )
    sums = [
        total
        for _, total in sorted_rows(
            contributions_df.groupBy("user_id").sum("contribution")
        )
    ]
    forest = FORESTS["b"]
    assert sums == pytest.approx(
        [
            reference_forest_proba(forest, features)
            - reference_forest_proba(forest, features, 0)
            for features in INPUTS
        ]
    )


@pytest.mark.parametrize(
    ("nodes", "problem"),
    [
        ([], "has no nodes"),
        ([None], "leaf without a probability"),
        (
            [split("pf", 0.0, 1, 2), leaf(0.5), leaf(math.nan)],
            "leaf without a probability",
        ),
        ([split("age", 0.0, 1, 1), leaf(0.5)], "no model input"),
        ([split("pf", None, 1, 1), leaf(0.5)], "without a threshold"),
        ([split("pf", 0.0, 1, 2), leaf(0.5)], "node that it does not have"),
        ([split("pf", 0.0, None, 1), leaf(0.5)], "node that it does not have"),
        ([split("pf", 0.0, 1, 2), split("pf", -9.0, 0, 2), leaf(0.5)], "has a cycle"),
    ],
)
def test_rejects_malformed_tree(spark, users, nodes, problem):
    trees_df = make_trees_df(spark, {"a": [FORESTS["a"][1], nodes, FORESTS["a"][2]]})
    with pytest.raises(MalformedTreeError, match=f"tree -1 .*{problem}"):
        with_proba(cross_join_models(users, ["a"]), trees_df)


def test_rejects_missing_feature_values(spark):
    user_models_df = cross_join_models(
        make_matrix_df(spark, np.full((1, 17), np.nan), [0]), ["a"]
    )
    with pytest.raises(PythonException, match="null or NaN"):
        with_proba(user_models_df, make_trees_df(spark, FORESTS)).collect()


def test_importance_is_exactly_zero_for_constant_and_unused_features(spark, spread_out):
    inputs = make_random_inputs(400, seed=1)
    inputs[:, MODEL_INPUTS.index("inversor")] = 1
    matrix_df = make_matrix_df(spark, inputs, inputs[:, MODEL_INPUTS.index("pf")] > 0)
    nodes = [split("pf", 0.0, 1, 2), leaf(0.1), split("inversor", 0.5, 1, 3), leaf(0.9)]
    trees_df = make_trees_df(spark, {"m": [nodes]})
    auc_drops = dict(
        sorted_rows(
            compute_permutation_importance(matrix_df, trees_df, "m"),
            "input_name",
            "auc_drop",
        )
    )
    assert auc_drops.pop("pf") == pytest.approx(0.5, abs=0.03)
    assert list(auc_drops.values()) == [0.0] * 16
    assert compute_permutation_importance(
        matrix_df.where("label = 1"), trees_df, "m"
    ).isEmpty()
    assert compute_permutation_importance(matrix_df, trees_df, "unknown").isEmpty()


def test_importance_approximates_exact_expected_value(spark, typical_tables):
    matrix_pdf = modelling.training_matrix(spark, typical_tables).toPandas()
    inputs = np.ascontiguousarray(matrix_pdf[list(MODEL_INPUTS)])
    labels = matrix_pdf.label.to_numpy()
    trees_df = (
        InputTables(spark, typical_tables)
        .trees()
        .where("model = 'prefix-2024-05-01.pkl'")
    )
    forest = flatten_trees(trees_df.toArrow(), MODEL_INPUTS)

    def compute_expected_auc(feature_index: int) -> float:
        """Return the AUC over all (user, feature value) pairs, weighted by value frequency."""
        values, counts = np.unique(inputs[:, feature_index], return_counts=True)
        perturbed_inputs = np.repeat(inputs, len(values), axis=0)
        perturbed_inputs[:, feature_index] = np.tile(values, len(inputs))
        _, rank = np.unique(
            sum_reached_probas(forest, perturbed_inputs)[:, 0], return_inverse=True
        )
        positive = np.bincount(rank, np.outer(labels, counts).ravel())
        negative = np.bincount(rank, np.outer(1 - labels, counts).ravel())
        return (
            positive
            @ (negative.cumsum() - negative / 2)
            / positive.sum()
            / negative.sum()
        )

    expected_baseline = pairwise_auc(sum_reached_probas(forest, inputs)[:, 0], labels)
    importances = sorted_rows(
        modelling.forest_feature_importance(spark, typical_tables)
    )
    assert [name for name, _, _ in importances] == sorted(MODEL_INPUTS)
    for name, baseline_auc, auc_drop in importances:
        assert baseline_auc == pytest.approx(expected_baseline, abs=1e-12)
        expected_drop = expected_baseline - compute_expected_auc(
            MODEL_INPUTS.index(name)
        )
        assert auc_drop == pytest.approx(
            expected_drop, abs=0.2 / math.sqrt(labels.sum())
        )
