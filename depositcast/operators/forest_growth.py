"""Distributed random forest training that keeps the trees on the executors.

1. Features are binned, and rows with identical bins are aggregated into a count per label.
2. Each block of binned rows draws its share of every tree's Poisson bootstrap sample.
3. A node with too many rows for one task is split using the summed histograms of its blocks,
   which are then divided between its children without a shuffle.
4. The blocks of any other node are shuffled to a single task, which grows the whole subtree.

This follows Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles with MapReduce"
(2009). The fitted trees do not depend on the size threshold between steps 3 and 4.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.pandas.types import to_arrow_schema

from depositcast.operators.sampling import LABELS
from depositcast.operators.tree_splits import (
    NODE_DTYPE,
    Splitter,
    compute_bin_edges,
    prune_tree,
)
from depositcast.runtime import materialize, compute_task_count
from depositcast.schemas import BINARY, LONG, TREES, build_struct

# A binned row with 17 features takes 25 bytes.
MAX_TASK_ROWS = 1_000_000

# As in MLlib, sampling is only used for the bin edges; all rows are then binned and used to fit.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_ROWS_PER_BLOCK = 8_192
_TREE_ROWS_PER_TASK = (100_000, 1_000_000)

_NODE_KEY = ["tree_id", "node"]
# `packed` is a serialized NumPy array for the node: training rows, a histogram or fitted nodes.
_PACKED_BLOCKS_SCHEMA = build_struct(tree_id=LONG, node=LONG, packed=BINARY)
_FITTED_TREES_SCHEMA = build_struct(tree_id=LONG, nodes=TREES["nodes"].dataType)


def grow_forest(
    train_df: DataFrame,
    inputs: Sequence[str],
    *,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    inputs_per_split: int,
    max_bins: int,
    seed: int,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit a forest to materialized `features` and `label`, returning `tree_id` and `nodes`."""
    if (
        not 0 <= max_depth <= 61
        or min(trees, min_leaf_rows, inputs_per_split, max_bins - 1) < 1
    ):
        raise ValueError(
            "a forest needs a depth of 0 to 61, two bins or more and positive counts"
        )
    vectors = train_df.select(vector_to_array("features").alias("vector"), "label")
    bin_edges = _compute_bin_edges(vectors, max_bins, seed)
    bins_per_feature = np.array([len(edges) + 1 for edges in bin_edges])
    splitter = Splitter(
        bins_per_feature, inputs_per_split, max_depth, min_leaf_rows, seed % 2**64
    )

    binned = materialize(_bin_features(vectors, bin_edges, splitter))
    num_rows = binned.count()
    num_tasks = compute_task_count(
        train_df.sparkSession, num_rows * trees, *_TREE_ROWS_PER_TASK
    )
    blocks = _draw_bootstrap_samples(
        binned, math.ceil(num_rows / _ROWS_PER_BLOCK), trees, splitter
    )

    node_dfs = []
    has_large_nodes = num_rows > max_task_rows
    while has_large_nodes:
        blocks = materialize(blocks)
        node_sizes = blocks.groupBy(_NODE_KEY).agg(
            F.sum(octet_length("packed")).alias("size")
        )
        too_large = node_sizes.where(
            col("size") > max_task_rows * splitter.row_type.itemsize
        )
        large_nodes = broadcast(materialize(too_large))
        if has_large_nodes := not large_nodes.isEmpty():
            node_dfs.append(
                _grow_subtrees(
                    blocks.join(large_nodes, _NODE_KEY, "anti"), splitter, num_tasks
                )
            )
            splits, blocks = _split_in_place(
                blocks.join(large_nodes, _NODE_KEY, "semi"), splitter
            )
            node_dfs.append(splits)
    nodes = reduce(
        DataFrame.union, node_dfs, _grow_subtrees(blocks, splitter, num_tasks)
    )
    return materialize(
        _assemble_trees(
            nodes.repartition(min(num_tasks, trees), "tree_id"), inputs, bin_edges
        )
    )


def _compute_bin_edges(
    vectors: DataFrame, max_bins: int, seed: int
) -> list[np.ndarray]:
    fraction = min(max(_BIN_EDGE_SAMPLE_ROWS, max_bins**2) / vectors.count(), 1.0)
    sample = _lists_to_matrix(vectors.sample(fraction, seed).toArrow()["vector"])
    return [compute_bin_edges(values, max_bins) for values in sample.T]


def _bin_features(
    vectors: DataFrame, bin_edges: Sequence[np.ndarray], splitter: Splitter
) -> DataFrame:
    """Return one row per distinct combination of `bins`, with its per-label `counts`."""

    @arrow_udf("binary")
    def encode_bins(vector: pa.Array) -> pa.Array:
        bin_indices = [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, _lists_to_matrix(vector).T)
        ]
        bins = np.column_stack(bin_indices).astype(splitter.row_type["bins"].base)
        return pa.array(bins.view(f"V{bins[0].nbytes}").ravel().tolist(), pa.binary())

    label_counts = F.array(*[count_if(col("label") == label) for label in LABELS])
    return vectors.groupBy(encode_bins("vector").alias("bins")).agg(
        label_counts.alias("counts")
    )


def _draw_bootstrap_samples(
    binned: DataFrame, num_blocks: int, trees: int, splitter: Splitter
) -> DataFrame:
    """Sample each tree's root rows in blocks. Draws depend on row content, not on partitioning."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("bins")
        bins_dtype = splitter.row_type["bins"]
        rows = np.empty(len(block), splitter.row_type)
        counts = _lists_to_matrix(block["counts"])
        rows["bins"] = _unpack_array(block["bins"], bins_dtype.base).reshape(
            len(block), -1
        )
        samples = []
        for tree_id in range(trees):
            rng = np.random.default_rng(
                [splitter.seed, tree_id, block["block"][0].as_py() + 1]
            )
            rows["counts"] = sampled_counts = rng.poisson(counts)
            samples.append(
                (
                    tree_id,
                    1,
                    rows.take(
                        np.flatnonzero(sampled_counts[:, 0] + sampled_counts[:, 1])
                    ),
                )
            )
        return _pack_arrays(samples)

    bucketed = binned.withColumn("block", pmod(F.hash("bins"), lit(num_blocks)))
    return (
        bucketed.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(sample_block, _PACKED_BLOCKS_SCHEMA)
    )


def _split_in_place(
    blocks: DataFrame, splitter: Splitter
) -> tuple[DataFrame, DataFrame]:
    """Split nodes without shuffling their rows. Return the fitted nodes and the child blocks."""

    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_id, node_id, packed in _iter_row_tuples(batches):
            rows = np.frombuffer(packed, splitter.row_type)
            candidate_features = splitter.tried_slots(tree_id, np.array([node_id]))
            histogram = splitter.histogram(
                candidate_features, rows, np.zeros(len(rows), np.int64)
            )
            yield from _pack_arrays([(tree_id, node_id, histogram)]).to_batches()

    def find_best_split(histograms: pa.Table) -> pa.Table:
        tree_id, node_id = _get_node_key(histograms)
        block_histograms = _unpack_array(histograms["packed"], np.int64).reshape(
            len(histograms), 2, -1
        )
        candidate_features = splitter.tried_slots(tree_id, np.array([node_id]))
        histogram = block_histograms.sum(axis=0)
        return _pack_arrays(
            [
                (
                    tree_id,
                    node_id,
                    splitter.choose(np.array([node_id]), candidate_features, histogram),
                )
            ]
        )

    def apply_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, node_id, packed_rows, packed_split in _iter_row_tuples(batches):
            rows, (split,) = np.frombuffer(
                packed_rows, splitter.row_type
            ), np.frombuffer(packed_split, NODE_DTYPE)
            if split["slot"] >= 0:
                is_right = rows["bins"][:, split["slot"]] > split["bin"]
                children = [
                    (tree_id, 2 * node_id + side, rows[is_right == side])
                    for side in (0, 1)
                ]
                yield from _pack_arrays(children).to_batches()

    histograms = blocks.mapInArrow(compute_histograms, _PACKED_BLOCKS_SCHEMA)
    splits = materialize(
        histograms.groupBy(_NODE_KEY).applyInArrow(
            find_best_split, _PACKED_BLOCKS_SCHEMA
        )
    )
    blocks_with_splits = blocks.join(
        broadcast(splits.withColumnRenamed("packed", "chosen")), _NODE_KEY
    )
    return splits, blocks_with_splits.mapInArrow(apply_splits, _PACKED_BLOCKS_SCHEMA)


def _grow_subtrees(blocks: DataFrame, splitter: Splitter, num_tasks: int) -> DataFrame:
    """Grow the subtree rooted at each node in `blocks` and return its fitted nodes."""

    def grow_subtree(node_blocks: pa.Table) -> pa.Table:
        rows = _unpack_array(node_blocks["packed"], splitter.row_type)
        return _pack_arrays(
            [
                (
                    *_get_node_key(node_blocks),
                    splitter.subtree(*_get_node_key(node_blocks), rows),
                )
            ]
        )

    return (
        blocks.repartition(num_tasks, *_NODE_KEY)
        .groupBy(_NODE_KEY)
        .applyInArrow(grow_subtree, _PACKED_BLOCKS_SCHEMA)
    )


def _assemble_trees(
    packed_nodes: DataFrame, inputs: Sequence[str], bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    """Return one row per tree, with `nodes` in the schema of the trees table."""
    thresholds = np.concatenate([np.append(edges, np.nan) for edges in bin_edges])
    feature_offsets = np.cumsum([0, *[len(edges) + 1 for edges in bin_edges]])

    def assemble_tree(tree: pa.Table) -> pa.Table:
        nodes = prune_tree(_unpack_array(tree["packed"], NODE_DTYPE))
        feature_indices = nodes["slot"].clip(0)
        is_leaf = nodes["slot"] < 0
        left_child = np.searchsorted(nodes["number"], 2 * nodes["number"]).astype(
            np.int32
        )
        threshold = thresholds[
            np.where(is_leaf, 0, feature_offsets[feature_indices] + nodes["bin"])
        ]
        fields = {
            "feature": pa.array(inputs).take(pa.array(feature_indices, mask=is_leaf)),
            "threshold": pa.array(threshold, mask=is_leaf),
            "left_node": pa.array(left_child, mask=is_leaf),
            "right_node": pa.array(left_child + 1, mask=is_leaf),
            "proba": pa.array(nodes["proba"].copy()),
        }
        node_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        node_list = pa.ListArray.from_arrays([0, len(node_structs)], node_structs)
        return pa.table({"tree_id": tree["tree_id"][:1], "nodes": node_list})

    return packed_nodes.groupBy("tree_id").applyInArrow(
        assemble_tree, _FITTED_TREES_SCHEMA
    )


def _pack_arrays(arrays: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    rows = [
        {"tree_id": tree_id, "node": node_id, "packed": array.tobytes()}
        for tree_id, node_id, array in arrays
        if array.size
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(_PACKED_BLOCKS_SCHEMA))


def _unpack_array(packed: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _get_node_key(group: pa.Table) -> tuple[int, ...]:
    return tuple(group[name][0].as_py() for name in _NODE_KEY)


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)
