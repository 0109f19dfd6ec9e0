"""Distributed connected components for graphs of any size.

The graph is contracted until it is small, as in Bögeholz et al., "In-database Connected Component
Analysis" (2020). In each round every node merges into the neighbour with the lowest seeded hash,
which removes a constant fraction of the nodes even on a long chain.
"""

from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from depositcast.functions.numbers import seeded_hash
from depositcast.operators.skew import salted_join
from depositcast.runtime import materialize

# At or below this many edges, finishing in a single task is faster than further shuffles.
MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component` id, given edges as pairs of string or long ids.
    Nodes with no edge to another node are omitted."""
    edges = _deduplicate_edges(edges.toDF("node", "other"))
    contractions = []
    while edges.count() > max_edges_per_task:
        symmetric_edges = edges.union(edges.select("other", "node"))
        contractions.append(
            materialize(_find_min_neighbours(symmetric_edges, seed=len(contractions)))
        )
        half_relabelled = materialize(
            _relabel_and_reverse_edges(edges, contractions[-1])
        )
        edges = _deduplicate_edges(
            _relabel_and_reverse_edges(half_relabelled, contractions[-1])
        )

    output_schema = edges.toDF("node", "component").schema
    components = materialize(edges.coalesce(1).mapInArrow(_union_find, output_schema))
    for contraction in reversed(contractions):
        parent_components = components.withColumnRenamed("node", "joins")
        resolved = salted_join(contraction, parent_components, "joins", "node", "left")
        components = materialize(
            resolved.select("node", coalesce("component", "joins").alias("component"))
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("node") != col("other"))
    ordered = without_self_loops.select(
        least("node", "other"), greatest("node", "other")
    )
    return materialize(ordered.toDF("node", "other").distinct())


def _find_min_neighbours(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative, `joins`: itself or a neighbour, whichever hashes lowest."""
    node_priority, neighbour_priority = (
        struct(
            seeded_hash(endpoint, "contraction", seed).alias("ticket"),
            col(endpoint).alias("id"),
        )
        for endpoint in ("node", "other")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min(least(node_priority, neighbour_priority))["id"].alias("joins")
    )


def _relabel_and_reverse_edges(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    """Replace each edge's source node with its representative, then reverse the edge."""
    return (
        salted_join(edges, contraction, "node", "other")
        .select("other", "joins")
        .toDF("node", "other")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find over a bounded number of edges."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for node, other in zip(*batch.to_pydict().values()):
            parent[find_root(node)] = find_root(other)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
