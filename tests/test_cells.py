"""Property-based tests for the NumPy routines behind the nearest-neighbour search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from depositcast.operators.cells import (
    find_cells_within_radius,
    find_k_nearest,
    assign_cells,
    build_kd_tree,
    with_bounding_boxes,
)

COORDINATES = st.sampled_from([0.0, 1.0]) | st.floats(-1e6, 1e6)
POINTS = arrays(float, st.tuples(st.integers(1, 60), st.just(3)), elements=COORDINATES)

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


def pairwise_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(queries[:, None] - targets).sum(axis=2))


@hypothesis_settings
@given(POINTS)
def test_cell_exceeds_max_size_only_for_identical_points(points):
    cell_ids = assign_cells(build_kd_tree(points, 4), points)
    for members in (points[cell_ids == leaf] for leaf in np.unique(cell_ids)):
        assert len(members) <= 4 or (members == members[0]).all()


@hypothesis_settings
@given(POINTS, POINTS, st.floats(0, 3))
def test_radius_search_finds_every_cell_with_a_neighbour_for_any_sample(
    points, sample, radius
):
    tree = build_kd_tree(sample, 2)
    cell_ids = assign_cells(tree, points)
    leaves = np.unique(cell_ids)
    lower_bounds = np.array([points[cell_ids == leaf].min(axis=0) for leaf in leaves])
    upper_bounds = np.array([points[cell_ids == leaf].max(axis=0) for leaf in leaves])

    bounded_tree = with_bounding_boxes(tree, leaves, lower_bounds, upper_bounds)
    candidates = list(
        zip(
            *find_cells_within_radius(
                bounded_tree, points, np.full(len(points), radius)
            )
        )
    )
    query_indices, neighbour_indices = np.nonzero(
        pairwise_distances(points, points) <= radius
    )
    assert len(set(candidates)) == len(candidates)
    assert set(candidates) >= set(zip(query_indices, cell_ids[neighbour_indices]))


@hypothesis_settings
@given(POINTS, POINTS)
def test_k_nearest_distances_match_brute_force(queries, targets):
    _, distances = find_k_nearest(queries, targets, 6)
    expected = np.sort(pairwise_distances(queries, targets))[:, :6]
    np.testing.assert_allclose(np.sort(distances), expected, rtol=1e-12)
