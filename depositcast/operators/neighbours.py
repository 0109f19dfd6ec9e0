"""Find each user's k nearest neighbours by Euclidean distance over the model features.

The search is exact by default and avoids a full cross join:

1. Users with identical feature vectors form one *point*. Each point keeps up to k + 1
   representative users, enough for any query, so heavily duplicated vectors add little cost.
2. A k-d tree partitions the space into cells of about `cell_size` representatives.
3. A point's own cell gives an upper bound on the distance to its neighbours. Only cells whose
   bounding box is within that radius are searched.
4. Each searched cell yields k + 1 candidates. The closest are joined back to the point's users.

A positive `slack` makes the search approximate: step 3 prunes cells that could only contain a
slightly closer neighbour, as in Arya et al., "An Optimal Algorithm for Approximate Nearest
Neighbor Searching" (1998).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from depositcast.functions.numbers import hash_to_uniform
from depositcast.operators.cells import (
    KDTree,
    find_cells_within_radius,
    find_k_nearest,
    assign_cells,
    build_kd_tree,
    with_bounding_boxes,
)
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.skew import salted_join
from depositcast.runtime import materialize, compute_task_count
from depositcast.schemas import DOUBLE, LONG, STRING, build_struct
from depositcast.spec import SEED

NUM_NEIGHBOURS = 5
CELL_SIZE = 1024

# The k-d tree is built from a bounded sample, which also limits its broadcast size.
# The sample only affects load balancing, not the result of the exact search.
_SAMPLES_PER_CELL = 16
_MAX_SAMPLE_SIZE = 500_000

# A cell with more query points than this is split into shards and searched by multiple tasks.
_VISITORS_PER_SHARD = 8192
_CELLS_PER_TASK = 256

_USER_VECTOR_SCHEMA = build_struct(user_id=STRING, vector=ArrayType(DOUBLE))


def assemble_vectors(
    feature_matrix: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Select `user_id` and combine the feature columns into a `vector` array column."""
    return feature_matrix.select("user_id", array(*inputs).alias("vector"))


def find_nearest_neighbours(
    users: DataFrame,
    k: int = NUM_NEIGHBOURS,
    slack: float = 0.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return up to `k` nearest other users for each row of the `assemble_vectors` output.

    With `slack`, the neighbour at each rank is at most 1 + `slack` times as far as the exact one.
    """
    neighbour_lists = with_neighbours(
        users, build_neighbourhoods(users, k, slack, cell_size), k, "user_id"
    )
    ranked = neighbour_lists.select(
        "user_id", posexplode("neighbours").alias("position", "neighbour")
    )
    return ranked.select(
        "user_id",
        (col("position") + 1).alias("neighbour_rank"),
        col("neighbour.user_id").alias("neighbour_id"),
        "neighbour.distance",
    )


def build_neighbourhoods(
    users: DataFrame,
    k: int = NUM_NEIGHBOURS,
    slack: float = 0.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each distinct `vector` with its k + 1 nearest users in `nearby`, closest first."""
    # Spark also applies this window limit before the shuffle, so duplicate vectors cause no skew.
    vector_window = Window.partitionBy("vector").orderBy(xxhash64("user_id"), "user_id")
    ranked = users.withColumn("place", row_number().over(vector_window))
    representatives = materialize(ranked.filter(col("place") <= k + 1))

    total = representatives.count()
    tasks = compute_task_count(
        users.sparkSession, total, cell_size, _CELLS_PER_TASK * cell_size
    )
    kd_tree = _plan_cells(representatives, total, cell_size)
    if kd_tree is None:
        members = representatives.withColumns({"cell": lit(0), "shard": lit(0)})
        queries = members.filter(col("place") == 1)
    else:
        members = _assign_cells(representatives, kd_tree)
        kd_tree = _compute_cell_bounds(members, kd_tree)
        queries = materialize(
            _find_candidate_cells(
                members.repartition(tasks, "cell"), kd_tree, k + 1, slack
            )
        )
        queries, members = _salt_skewed_cells(queries, members)

    distance_window = Window.partitionBy("point").orderBy("distance", "user_id")
    nearest = (
        _find_candidate_neighbours(queries, members, k + 1, tasks)
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k + 1)
    )
    sorted_neighbours = sort_array(
        collect_list(struct("distance", "user_id", "vector"))
    )
    neighbourhoods = nearest.groupBy("point").agg(sorted_neighbours.alias("nearby"))
    # The closest candidate is one of the point's own users, so it has the point's vector.
    return neighbourhoods.select(col("nearby")[0]["vector"].alias("vector"), "nearby")


def with_neighbours(
    users: DataFrame, neighbourhoods: DataFrame, k: int, salt_col: str
) -> DataFrame:
    """Add a `neighbours` column with each user's `k` nearest neighbours, excluding themselves."""
    other_users = F.filter(
        "nearby", lambda neighbour: neighbour["user_id"] != col("user_id")
    )
    joined = salted_join(users, neighbourhoods, "vector", salt_col)
    return joined.withColumn("neighbours", F.slice(other_users, 1, k)).drop("nearby")


def _plan_cells(
    representatives: DataFrame, total: int, cell_size: int
) -> KDTree | None:
    """Build a k-d tree from a sample, or return None if one cell is enough or the sample is empty."""
    if total <= cell_size:
        return None
    fraction = min(_SAMPLES_PER_CELL / cell_size, _MAX_SAMPLE_SIZE / total)
    sample = representatives.filter(
        hash_to_uniform("user_id", "cells", SEED) < fraction
    ).toArrow()
    if len(sample) == 0:
        return None
    return build_kd_tree(
        _vectors_to_numpy(sample.sort_by("user_id")["vector"]), _SAMPLES_PER_CELL
    )


def _assign_cells(representatives: DataFrame, kd_tree: KDTree) -> DataFrame:
    broadcast_tree = representatives.sparkSession.sparkContext.broadcast(tuple(kd_tree))

    @arrow_udf("long")
    def get_cell_ids(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(KDTree(*broadcast_tree.value), _vectors_to_numpy(vectors))
        )

    return materialize(representatives.withColumn("cell", get_cell_ids("vector")))


def _compute_cell_bounds(members: DataFrame, kd_tree: KDTree) -> KDTree:
    """Add the bounding box of each cell's members to the tree. Boxes prune far better than split
    planes: across a split on a binary feature, the distance bound is 1 rather than 0.5.
    """
    coordinates = members.select("cell", posexplode("vector").alias("axis", "value"))
    bounds = coordinates.groupBy("cell", "axis").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    boxes = bounds.toArrow().sort_by([("cell", "ascending"), ("axis", "ascending")])
    leaf_ids = np.unique(boxes["cell"].to_numpy())
    lower_bounds, upper_bounds = (
        boxes[name].to_numpy().reshape(len(leaf_ids), -1) for name in ("low", "high")
    )
    return with_bounding_boxes(kd_tree, leaf_ids, lower_bounds, upper_bounds)


def _find_candidate_cells(
    members: DataFrame, kd_tree: KDTree, num_candidates: int, slack: float
) -> DataFrame:
    """Return one row per query point and cell that may contain one of its neighbours."""
    broadcast_tree = members.sparkSession.sparkContext.broadcast(tuple(kd_tree))

    def find_cells_to_search(cell_members: pa.Table) -> pa.Table:
        points = cell_members.filter(cell_members["place"].to_numpy() == 1)
        query_vectors = _vectors_to_numpy(points["vector"])
        _, distances = find_k_nearest(
            query_vectors, _vectors_to_numpy(cell_members["vector"]), num_candidates
        )
        radii = (
            distances.max(axis=1)
            if len(cell_members) >= num_candidates
            else np.full(len(points), math.inf)
        )
        query_index, cell_ids = find_cells_within_radius(
            KDTree(*broadcast_tree.value), query_vectors, radii / (1 + slack)
        )
        return _take_users(points, query_index).append_column("cell", [cell_ids])

    return members.groupBy("cell").applyInArrow(
        find_cells_to_search, build_struct(_USER_VECTOR_SCHEMA, cell=LONG)
    )


def _salt_skewed_cells(
    queries: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash each cell's queries into shards of bounded size and replicate its members to each shard.

    The broadcast side has only one row per cell.
    """
    num_shards = ceil(count("*") / _VISITORS_PER_SHARD).cast("int").alias("shards")
    shard_counts = broadcast(queries.groupBy("cell").agg(num_shards))
    query_shard = pmod(F.hash("user_id"), "shards")
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    return (
        queries.join(shard_counts, "cell").withColumn("shard", query_shard),
        members.join(shard_counts, "cell").withColumn("shard", all_shards),
    )


def _find_candidate_neighbours(
    queries: DataFrame, members: DataFrame, num_candidates: int, tasks: int
) -> DataFrame:
    """Return the `num_candidates` nearest cell members for each query point and candidate cell.
    The `point` column holds the ID of the query point's first representative user."""

    def search_cell(cell_queries: pa.Table, cell_members: pa.Table) -> pa.Table:
        cell_members = cell_members.sort_by("user_id")
        member_index, distances = find_k_nearest(
            _vectors_to_numpy(cell_queries["location"]),
            _vectors_to_numpy(cell_members["vector"]),
            num_candidates,
        )
        query_index = np.repeat(np.arange(len(cell_queries)), member_index.shape[1])
        candidates = _take_users(cell_members, member_index.ravel())
        candidates = candidates.append_column(
            "point", cell_queries["point"].take(query_index).cast(pa.string())
        )
        return candidates.append_column("distance", [distances.ravel()])

    query_keys = ["visited_cell", "visited_shard"]
    member_keys = ["cell", "shard"]
    query_vectors = queries.select(*member_keys, "user_id", "vector").toDF(
        *query_keys, "point", "location"
    )
    member_vectors = members.select(*member_keys, "user_id", "vector")
    return (
        query_vectors.repartition(tasks, *query_keys)
        .groupBy(query_keys)
        .cogroup(member_vectors.repartition(tasks, *member_keys).groupBy(member_keys))
        .applyInArrow(
            search_cell,
            build_struct(_USER_VECTOR_SCHEMA, point=STRING, distance=DOUBLE),
        )
    )


def _take_users(users: pa.Table, index: np.ndarray) -> pa.Table:
    """Select users by row index, casting `user_id` to Arrow `string`.

    Spark may pass IDs as `large_string` but only accepts `string` in the result.
    """
    selected = users.take(index)
    return pa.table(
        {"user_id": selected["user_id"].cast(pa.string()), "vector": selected["vector"]}
    )


def _vectors_to_numpy(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
