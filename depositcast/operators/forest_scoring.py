"""Batch scoring of users with stored random forests.

The strategy depends on forest size. Up to `max_nodes` nodes are collected and broadcast, which
avoids shuffling users. Larger forests stay on the executors: groups of trees within that limit are
cogrouped with blocks of distinct feature vectors, and the scores are joined back to the users.

The `model` column identifies the forest for each row, so one pass can score several models. Rows
whose model has no trees are dropped.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.skew import salted_join
from depositcast.operators.tree_walk import (
    FlatTrees,
    flatten_trees,
    sum_credits,
    sum_reached_probas,
)
from depositcast.runtime import materialize, compute_task_count
from depositcast.schemas import LONG, STRING, build_struct
from depositcast.sources.small import create_literal_df

# At 40 bytes per node, this caps a broadcast at 20 MB.
MAX_BROADCAST_NODES = 500_000

_POINTS_PER_BLOCK = 200_000
_TREE_GROUPS_SCHEMA = build_struct(
    model=STRING, first_tree=LONG, last_tree=LONG, first_tile=LONG, blocks=LONG
)

_TREE_MEANS_COL = "_tree_means"
_POINT_COL = "_point"
_ROW_COL = "_row"

TreeSum = Callable[[FlatTrees, np.ndarray], np.ndarray]


def cross_join_models(matrix: DataFrame, models: Iterable[str]) -> DataFrame:
    """Replicate each row once per model, adding a `model` column."""
    model_names = array(*[lit(model) for model in models]).cast("array<string>")
    return matrix.withColumn("model", explode(model_names))


def estimate_scoring_partitions(matrix: DataFrame) -> int:
    """Estimate the partition count for a job that scores each user many times."""
    return compute_task_count(
        matrix.sparkSession, matrix.count(), fewest_rows=1_000, most_rows=200_000
    )


def with_proba(
    df: DataFrame,
    trees: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    max_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add `proba`, the mean leaf probability across the trees of each row's model."""
    means = _with_tree_means(df, trees, inputs, sum_reached_probas, 1, max_nodes)
    return means.withColumn("proba", col(_TREE_MEANS_COL)[0]).drop(_TREE_MEANS_COL)


def compute_top_contributions(
    df: DataFrame,
    trees: DataFrame,
    count: int = 3,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Return the `count` features with the highest contribution to each user's score.

    Each split on the decision path attributes its change in probability to the split feature, so a
    user's contributions sum to the score minus the mean root probability.
    """
    means = _with_tree_means(
        df, trees, inputs, sum_credits, len(inputs), MAX_BROADCAST_NODES
    )
    contributions = [
        struct(
            (-col(_TREE_MEANS_COL)[feature_idx]).alias("descending"),
            lit(name).alias("input_name"),
            col(_TREE_MEANS_COL)[feature_idx].alias("contribution"),
        )
        for feature_idx, name in enumerate(inputs)
    ]
    top_contributions = F.slice(sort_array(array(*contributions)), 1, count)
    return means.select(
        "user_id", posexplode(top_contributions).alias("position", "reason")
    ).select(
        "user_id",
        (col("position") + 1).alias("reason_rank"),
        "reason.input_name",
        "reason.contribution",
    )


def _with_tree_means(
    df: DataFrame,
    trees: DataFrame,
    inputs: Sequence[str],
    tree_sum: TreeSum,
    num_outputs: int,
    max_nodes: int,
) -> DataFrame:
    """Add an array of `num_outputs` means: `tree_sum` divided by the row's number of trees."""
    sizes_df = trees.select("model", "tree_id", array_size("nodes").alias("size"))
    tree_metadata = sorted(sizes_df.collect())
    forest_sizes = Counter(tree.model for tree in tree_metadata)
    df = df.filter(col("model").isin(list(forest_sizes)))
    if not tree_metadata:
        return df.withColumn(_TREE_MEANS_COL, array_repeat(lit(0.0), num_outputs))
    if sum(tree.size or 0 for tree in tree_metadata) <= max_nodes:
        broadcast_forests = df.sparkSession.sparkContext.broadcast(
            _fetch(trees, tree_metadata, inputs)
        )
        tree_means_udf = _make_tree_means_udf(
            broadcast_forests, tree_sum, num_outputs, forest_sizes
        )
        return df.withColumn(_TREE_MEANS_COL, tree_means_udf("model", *inputs))

    # Deduplicate on model and features so that each distinct point is scored only once.
    with_row_id = materialize(df.withColumn(_ROW_COL, monotonically_increasing_id()))
    users = with_row_id.withColumn(_POINT_COL, struct("model", *inputs))
    distinct_points = users.select(_POINT_COL).distinct()
    points = materialize(
        distinct_points.withColumn(_ROW_COL, monotonically_increasing_id())
    )

    # Sum tree groups in a fixed order so points that reach the same leaves get identical scores.
    ordered_sum = aggregate(
        sort_array(collect_list(struct("tile", "sums"))),
        array_repeat(lit(0.0), num_outputs),
        lambda acc, x: zip_with(acc, x["sums"], lambda a, b: a + b),
    )
    partial_sums = _sum_by_tree_group(
        points, trees, tree_metadata, inputs, tree_sum, max_nodes
    )
    totals = (
        partial_sums.groupBy(_ROW_COL)
        .agg(ordered_sum.alias("sums"))
        .join(points, _ROW_COL)
    )
    forest_size_map = create_map(
        *[lit(item) for pair in forest_sizes.items() for item in pair]
    )
    mean = transform(
        "sums", lambda value: value / forest_size_map[col(_POINT_COL)["model"]]
    )
    means = materialize(totals.select(_POINT_COL, mean.alias(_TREE_MEANS_COL)))
    return salted_join(users, means, _POINT_COL, _ROW_COL).drop(_POINT_COL, _ROW_COL)


def _sum_by_tree_group(
    points: DataFrame,
    trees: DataFrame,
    tree_metadata: Sequence[Row],
    inputs: Sequence[str],
    tree_sum: TreeSum,
    max_nodes: int,
) -> DataFrame:
    """Compute partial `sums` for each point over each group of its model's trees.

    A `tile` pairs one tree group with one block of points. A task holds only one tile at a time.
    """
    point_counts = Counter(
        dict(points.groupBy(f"{_POINT_COL}.model").count().collect())
    )
    tile_plan, num_tiles = [], 0
    for model, model_trees in groupby(tree_metadata, attrgetter("model")):
        if num_blocks := math.ceil(point_counts[model] / _POINTS_PER_BLOCK):
            for tree_group in _group_trees(list(model_trees), max_nodes):
                tile_plan.append(
                    (
                        model,
                        tree_group[0].tree_id,
                        tree_group[-1].tree_id,
                        num_tiles,
                        num_blocks,
                    )
                )
                num_tiles += num_blocks

    def join_tile_plan(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(
                create_literal_df(df.sparkSession, tile_plan, _TREE_GROUPS_SCHEMA)
            ),
            "model",
        )

    def score_tile(block: pa.Table, tree_group: pa.Table) -> pa.Table:
        features = _build_input_matrix([block[name] for name in inputs])
        sums = tree_sum(flatten_trees(tree_group.sort_by("tree_id"), inputs), features)
        return block.select([_ROW_COL, "tile"]).append_column(
            "sums", _matrix_to_lists(sums)
        )

    first_tile = col("first_tile")
    point_tile = (first_tile + pmod(F.hash(_ROW_COL), "blocks")).alias("tile")
    group_tiles = explode(sequence(first_tile, first_tile + col("blocks") - 1)).alias(
        "tile"
    )
    tiled_points = join_tile_plan(points.select(_ROW_COL, f"{_POINT_COL}.*")).select(
        point_tile, _ROW_COL, *inputs
    )
    in_group = col("tree_id").between(col("first_tree"), col("last_tree"))
    tiled_trees = (
        join_tile_plan(trees).filter(in_group).select(group_tiles, "tree_id", "nodes")
    )
    by_tile = [
        side.repartition(2 * num_tiles + 1, "tile").groupBy("tile")
        for side in (tiled_points, tiled_trees)
    ]
    output_schema = f"{_ROW_COL} long, tile long, sums array<double>"
    return by_tile[0].cogroup(by_tile[1]).applyInArrow(score_tile, output_schema)


def _group_trees(tree_metadata: Sequence[Row], max_nodes: int) -> list[list[Row]]:
    """Group consecutive trees up to `max_nodes` nodes; an oversized tree gets its own group."""
    groups: list[list[Row]] = []
    remaining_capacity = 0
    for tree in tree_metadata:
        size = tree.size or 0
        if not groups or size > remaining_capacity:
            groups.append([])
            remaining_capacity = max_nodes
        groups[-1].append(tree)
        remaining_capacity -= size
    return groups


def _fetch(
    trees: DataFrame, tree_metadata: Sequence[Row], inputs: Sequence[str]
) -> dict[str, tuple]:
    """Collect the trees listed in `tree_metadata` to the driver as flat arrays, keyed by model."""
    by_model = groupby(tree_metadata, attrgetter("model"))
    ids_by_model = {
        model: [tree.tree_id for tree in model_trees] for model, model_trees in by_model
    }
    predicates = [
        (col("model") == model) & col("tree_id").between(tree_ids[0], tree_ids[-1])
        for model, tree_ids in ids_by_model.items()
    ]
    selected_trees = trees.filter(reduce(or_, predicates))
    table = selected_trees.toArrow().sort_by("tree_id")
    return {
        model: tuple(
            flatten_trees(table.filter(pc.equal(table["model"], model)), inputs)
        )
        for model in ids_by_model
    }


def _make_tree_means_udf(
    broadcast_forests: Broadcast,
    tree_sum: TreeSum,
    num_outputs: int,
    forest_sizes: dict[str, int],
) -> Callable[..., Column]:
    @arrow_udf("array<double>")
    def tree_means(model: pa.Array, *columns: pa.Array) -> pa.Array:
        features = _build_input_matrix(columns)
        means = np.zeros((len(model), num_outputs))
        for name in pc.unique(model).to_pylist():
            row_indices = np.flatnonzero(pc.equal(model, name))
            unique_rows, inverse = _deduplicate_rows(features[row_indices])
            sums = tree_sum(FlatTrees(*broadcast_forests.value[name]), unique_rows)
            means[row_indices] = sums[inverse] / forest_sizes[name]
        return _matrix_to_lists(means)

    return tree_means


def _build_input_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    features = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    if np.isnan(features).any():
        raise ValueError("a model input is null or NaN")
    return features


def _matrix_to_lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, values.shape[1]), values.ravel()
    )


def _deduplicate_rows(users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and their inverse indices; many users have identical features."""
    as_bytes = users.view(np.dtype((np.void, users.itemsize * users.shape[1]))).ravel()
    _, unique_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return users[unique_indices], inverse
