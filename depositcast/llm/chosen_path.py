"""Candidate generation for set similarity joins, based on Christiani et al., "Scalable and Robust
Set Similarity Join" (2018).

Every set starts at the root of several independent trees. Each node samples `1 / threshold` MinHash
sketch positions on average and routes each member to a child based on its token at each position.
A pair at the threshold is therefore expected to share one node per level, while less similar pairs
separate quickly. Small nodes are compared exhaustively, and large nodes are split again.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from depositcast.llm.kernels.batches import group_batches_by_key
from depositcast.llm.kernels.bits import mix64
from depositcast.llm.kernels.ragged import Ragged, concat_ranges
from depositcast.llm.kernels.similarity import (
    SKETCH_SIZE,
    TOKEN_TYPE,
    match_sketch_pairs,
    label_components,
)
from depositcast.operators.skew import broadcast_if_small, lookup_join
from depositcast.runtime import coalesce_by_size
from depositcast.schemas import LONG, build_struct

# Levels traversed between shuffles. A set's path depends only on its own tokens.
LEVELS = 4
# Subtrees started from each node that is still too large, to compensate for the recall lost by
# descending further.
SUBTREES = 3
MAX_TREES = 1000

_DENSITY_SAMPLE_SIZE = 64
_SETS_PER_BATCH = 2000
_MEMBERS_SCHEMA = build_struct(node=LONG, set_id=LONG)
_COMPARED_SCHEMA = build_struct(_MEMBERS_SCHEMA, other=LONG)


@dataclass(frozen=True)
class ChosenPathSearch:
    """A Chosen Path search that finds pairs of Jaccard similarity `threshold` with probability
    `recall` at any tree depth, and more similar pairs with higher probability. Nodes with at most
    `leaf_size` sets are compared exhaustively."""

    threshold: float
    recall: float = 0.99999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size >= 2
        ):
            raise ValueError(
                "needs a threshold in [0.5, 1], a recall in (0, 1) and leaves of two"
            )

    @property
    def fewest_agreeing(self) -> int:
        """Minimum number of matching sketch tokens. Uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement()), (1 - self.recall) / 10)
        )

    @property
    def trees(self) -> int:
        """Minimum number of independent trees needed to reach the target recall."""
        miss_probs = (
            self._miss_per_tree() ** np.arange(1, MAX_TREES + 1)[:, None]
            @ self._agreement()
        )
        if miss_probs[-1] > 1 - self.recall:
            raise ValueError(
                f"{MAX_TREES} trees do not reach a recall of {self.recall}"
            )
        return int(np.argmax(miss_probs <= 1 - self.recall)) + 1

    def descend(
        self,
        nodes: np.ndarray,
        rows: np.ndarray,
        sketches: np.ndarray,
        num_subtrees: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each sketch row down `LEVELS` levels from its node; return the new nodes and rows."""
        nodes, rows = _expand_child_nodes(
            nodes, rows, np.full(len(nodes), num_subtrees)
        )
        for _ in range(LEVELS):
            # Stochastic rounding keyed on the node hash, so all members get the same fan-out.
            fanout = (1 / self.threshold + (nodes >> 11) / 2**53).astype(np.int64)
            nodes, rows = _expand_child_nodes(nodes, rows, fanout)
            nodes = mix64(nodes ^ sketches[rows, (nodes >> 32) % SKETCH_SIZE])
        return nodes, rows

    def _agreement(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        p, n = self.threshold, SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def _miss_per_tree(self) -> np.ndarray:
        """Return the probability that an infinitely deep tree misses a pair, by matching token count."""
        collision_prob = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        extra_path_prob, min_fanout = math.modf(1 / self.threshold)
        miss_prob = np.zeros_like(collision_prob)
        for _ in range(200):
            miss_prob **= SUBTREES
            for _ in range(LEVELS):
                path_miss_prob = 1 - collision_prob * (1 - miss_prob)
                miss_prob = path_miss_prob**min_fanout * (
                    1 - extra_path_prob + extra_path_prob * path_miss_prob
                )
        miss_prob[: self.fewest_agreeing] = 1
        return miss_prob


def find_candidate_edges(sketches: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return (`set_id`, `other`) edges that place similar sets in the same connected component.

    `sketches` must be materialized, with one `sketch` per `set_id`. Each node emits at most one edge
    per member rather than all pairs. Splitting would not shrink a large node of mostly similar sets,
    so all its members are linked to one representative instead, with no loss of recall.
    """
    roots = sketches.withColumn("nodes", array(xxhash64(lit(search.seed))))
    members = _find_shared_nodes(roots, search, search.trees)
    is_leaf = col("size") <= search.leaf_size
    leaf_dfs, edge_dfs = [members.filter(is_leaf)], []
    sketches = active_sketches = _filter_member_sketches(members, sketches)
    while not (large_node_members := members.filter(~is_leaf)).isEmpty():
        active_sketches = _filter_member_sketches(large_node_members, active_sketches)
        dense_nodes = coalesce_by_size(
            _find_dense_nodes(large_node_members, active_sketches, search)
        )
        flagged_members = lookup_join(
            large_node_members, dense_nodes, "node", "set_id", "left"
        )
        edge_dfs.append(
            flagged_members.filter("is_dense").select(
                "set_id", col("first").alias("other")
            )
        )
        sparse_members = flagged_members.filter(isnull("is_dense"))
        if sparse_members.isEmpty():
            break
        parents = sparse_members.groupBy("set_id").agg(
            collect_list("node").alias("nodes")
        )
        members = _find_shared_nodes(
            parents.join(active_sketches, "set_id"), search, SUBTREES
        )
        leaf_dfs.append(members.filter(is_leaf))

    # Similar sets collide in many trees, so deduplicate identical leaves to compare them only once.
    sorted_set_ids = array_sort(collect_list("set_id")).alias("sets")
    leaf_groups = (
        reduce(DataFrame.union, leaf_dfs)
        .groupBy("node")
        .agg(sorted_set_ids)
        .select("sets")
    )
    distinct_leaves = leaf_groups.distinct().select(
        xxhash64("sets").alias("node"), "sets"
    )
    leaf_members = distinct_leaves.select("node", explode("sets").alias("set_id"))
    return reduce(
        DataFrame.union,
        edge_dfs,
        _compare_sketches(leaf_members, sketches, search).drop("node"),
    )


def _expand_child_nodes(
    nodes: np.ndarray, rows: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    child_ids = np.repeat(nodes, counts) + concat_ranges(0, counts).view(np.uint64)
    return mix64(child_ids), np.repeat(rows, counts)


def _decode_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.from_bytes(batch["sketch"], TOKEN_TYPE).values.reshape(
        -1, SKETCH_SIZE
    )


def _filter_member_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Keep only the members' sketches. Most sets soon become singletons and need no more shuffles."""
    member_ids = broadcast_if_small(
        coalesce_by_size(members.select("set_id").distinct())
    )
    return coalesce_by_size(
        sketches.select("set_id", "sketch").join(member_ids, "set_id", "semi")
    )


def _find_shared_nodes(
    parents: DataFrame, search: ChosenPathSearch, num_subtrees: int
) -> DataFrame:
    """Route each set down from its `nodes` and return the members of the resulting nodes that hold
    more than one set, with each node's `size` and smallest set ID (`first`)."""

    def assign_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for offset in range(0, len(input_batch), _SETS_PER_BATCH):
                batch = input_batch[offset : offset + _SETS_PER_BATCH]
                start_nodes = Ragged.from_lists(batch["nodes"])
                nodes, rows = search.descend(
                    start_nodes.values.view(np.uint64),
                    start_nodes.owners(),
                    _decode_sketches(batch),
                    num_subtrees,
                )
                columns = [nodes.view(np.int64), batch["set_id"].take(rows)]
                yield pa.record_batch(columns, _MEMBERS_SCHEMA.names)

    members = parents.select("set_id", "sketch", "nodes").mapInArrow(
        assign_nodes, _MEMBERS_SCHEMA
    )
    node_sizes = members.groupBy("node").agg(
        count("*").alias("size"), F.min("set_id").alias("first")
    )
    shared_nodes = coalesce_by_size(node_sizes.filter(col("size") > 1))
    return coalesce_by_size(lookup_join(members, shared_nodes, "node", "set_id"))


def _find_dense_nodes(
    members: DataFrame, sketches: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Return the nodes in which at least 25% of randomly sampled members link to an earlier member.
    The estimate only selects between two strategies that both preserve every pair in the node.
    """
    is_sampled = pmod(xxhash64("node", "set_id"), "size") < _DENSITY_SAMPLE_SIZE
    sample_edges = _compare_sketches(members.filter(is_sampled), sketches, search)
    match_rate = avg((col("set_id") != col("other")).cast("int"))
    return (
        sample_edges.groupBy("node")
        .agg((match_rate >= 0.25).alias("is_dense"))
        .filter("is_dense")
    )


def _compare_sketches(
    members: DataFrame, sketches: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Compare all sketch pairs within each small node. `other` is the smallest set ID in the
    member's connected component of matching sketches, which may be its own ID."""
    min_matches = search.fewest_agreeing

    def compare_within_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for node_batch in group_batches_by_key(batches, "node"):
            labels = label_components(
                match_sketch_pairs(_decode_sketches(node_batch), min_matches)
            )
            yield node_batch.select(_MEMBERS_SCHEMA.names).append_column(
                "other", node_batch["set_id"].take(labels)
            )

    member_sketches = members.select(_MEMBERS_SCHEMA.names).join(
        sketches.select("set_id", "sketch"), "set_id"
    )
    partitioned = member_sketches.repartition("node").sortWithinPartitions(
        "node", "set_id"
    )
    return partitioned.mapInArrow(compare_within_nodes, _COMPARED_SCHEMA)
