"""Test nearest-neighbour search and SMOTE against a brute-force distance matrix."""

from collections import Counter

import numpy as np
import pytest

from depositcast.operators import neighbours
from depositcast.operators.neighbours import assemble_vectors, find_nearest_neighbours
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.rebalancing import rebalance, generate_smote_rows
from depositcast.operators.sampling import count_labels
from depositcast.queries import modelling
from tests.builders import make_matrix_df, make_random_inputs
from tests.comparing import sorted_rows


class BruteForceNeighbours:
    """Pairwise distances between all users in a feature matrix, used as ground truth."""

    def __init__(self, matrix_df):
        users_pdf = matrix_df.toPandas()
        self.row = {user_id: idx for idx, user_id in enumerate(users_pdf.user_id)}
        self.inputs = users_pdf[list(MODEL_INPUTS)].to_numpy()
        self.distances = np.array(
            [np.linalg.norm(self.inputs - x, axis=1) for x in self.inputs]
        )
        np.fill_diagonal(self.distances, np.inf)
        self.k = min(5, len(users_pdf) - 1)
        self.nearest = np.sort(self.distances, axis=1)[:, : self.k]

    def listed_distances(self, neighbours_df) -> np.ndarray:
        """Validate the neighbour lists and return their distances indexed by user and rank."""
        rows = sorted_rows(neighbours_df)
        assert (
            len({(user, neighbour) for user, _, neighbour, _ in rows})
            == len(rows)
            == self.nearest.size
        )
        ranked_distances = np.full(self.nearest.shape, np.nan)
        for user, rank, neighbour, distance in rows:
            true_distance = self.distances[self.row[user], self.row[neighbour]]
            assert distance == pytest.approx(true_distance, rel=1e-12, abs=0)
            ranked_distances[self.row[user], rank - 1] = distance
        assert (np.diff(ranked_distances) >= 0).all()
        return ranked_distances

    def check_synthetic(self, synthetic) -> None:
        base, neighbour = (
            synthetic[name].map(self.row) for name in ("base_id", "neighbour_id")
        )
        assert (
            self.distances[base, neighbour] <= self.nearest[base, -1] * (1 + 1e-12)
        ).all()
        assert synthetic.gap.between(0, 1, inclusive="left").all()
        offset = synthetic.gap.to_numpy()[:, None] * (
            self.inputs[neighbour] - self.inputs[base]
        )
        np.testing.assert_allclose(
            synthetic[list(MODEL_INPUTS)], self.inputs[base] + offset
        )


def make_edge_case_inputs() -> np.ndarray:
    """Return inputs with one third identical rows, some near-duplicates and one extreme outlier."""
    inputs = make_random_inputs(900, seed=3)
    inputs[:300] = inputs[0]
    inputs[300:320] = inputs[300] + np.arange(20)[:, None] * 1e-9
    inputs[-1, 0] = 1e6
    return inputs


@pytest.mark.parametrize("cell_size", [16, 64, 1024])
def test_search_is_exact_for_any_cell_size(spark, spread_out, monkeypatch, cell_size):
    monkeypatch.setattr(neighbours, "_VISITORS_PER_SHARD", 50)
    matrix_df = make_matrix_df(spark, make_edge_case_inputs(), [1] * 900)
    reference = BruteForceNeighbours(matrix_df)
    actual = reference.listed_distances(
        find_nearest_neighbours(assemble_vectors(matrix_df), cell_size=cell_size)
    )
    np.testing.assert_allclose(actual, reference.nearest, rtol=1e-12, atol=0)


@pytest.mark.parametrize("count", [0, 1, 2, 6])
def test_small_input_returns_all_other_users_as_neighbours(spark, count):
    matrix_df = make_matrix_df(spark, make_random_inputs(count, seed=1), [1] * count)
    assert find_nearest_neighbours(assemble_vectors(matrix_df)).count() == count * (
        count - 1
    )


def test_approximate_search_has_bounded_error_and_high_recall(spark):
    matrix_df = make_matrix_df(spark, make_random_inputs(4000, seed=5), [1] * 4000)
    reference = BruteForceNeighbours(matrix_df)
    slack = modelling.NEIGHBOUR_SLACK
    approx_df = find_nearest_neighbours(
        assemble_vectors(matrix_df), slack=slack, cell_size=64
    )
    actual = reference.listed_distances(approx_df)
    assert (actual <= reference.nearest * (1 + slack) + 1e-12).all()
    assert (actual <= reference.nearest[:, -1:] + 1e-12).mean() >= 0.9


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_queries_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference = BruteForceNeighbours(
        modelling.training_matrix(spark, data_dir).where("label = 1")
    )
    exact = reference.listed_distances(modelling.minority_neighbours(spark, data_dir))
    np.testing.assert_allclose(exact, reference.nearest, rtol=1e-12, atol=0)
    approx = reference.listed_distances(
        modelling.approx_minority_neighbours(spark, data_dir)
    )
    assert (approx <= reference.nearest[:, -1:] + 1e-12).mean() >= 0.9
    synthetic = modelling.smote_oversample(spark, data_dir).toPandas()
    assert len(synthetic) == len(reference.row) * 3 // 2
    reference.check_synthetic(synthetic)


def test_smote_samples_uniformly(spark):
    matrix_df = make_matrix_df(
        spark, make_random_inputs(3010, seed=2), [0] * 10 + [1] * 3000
    )
    synthetic = generate_smote_rows(matrix_df, ratio=0.001).toPandas()
    assert len(synthetic) == 2990
    assert set(synthetic.label) == {0}
    BruteForceNeighbours(matrix_df.where("label = 0")).check_synthetic(synthetic)
    pair_counts = Counter(zip(synthetic.base_id, synthetic.neighbour_id))
    assert len(pair_counts) == 50
    assert 30 < min(pair_counts.values()) <= max(pair_counts.values()) < 95
    assert np.abs(np.sort(synthetic.gap) - np.linspace(0, 1, 2990)).max() < 0.04


def test_smote_depends_on_seed_but_not_row_order(spark, spread_out):
    matrix_df = make_matrix_df(spark, make_edge_case_inputs(), [1, 0, 0, 0] * 225)
    baseline = sorted_rows(generate_smote_rows(matrix_df))
    assert (
        sorted_rows(generate_smote_rows(matrix_df.orderBy("pf").repartition(3)))
        == baseline
    )
    assert sorted_rows(generate_smote_rows(matrix_df, seed=1)) != baseline


@pytest.mark.parametrize(
    ("before", "after"),
    [((79, 17), (42, 42)), ((7, 3), (7, 7)), ((4, 4), (4, 4)), ((9, 1), (2, 1))],
)
def test_rebalanced_class_counts(spark, before, after):
    labels = [0] * before[0] + [1] * before[1]
    matrix_df = make_matrix_df(spark, make_random_inputs(len(labels), seed=4), labels)
    assert tuple(count_labels(rebalance(matrix_df)).values()) == after
