"""Find near-duplicate documents as connected components of pairs with similar word shingle sets.

1. Compute a MinHash sketch and a shingle set digest for each text in one pass, then deduplicate
   identical sets by digest.
2. Run a Chosen Path search to group candidate sets into *neighbourhoods*.
3. Rebuild the full shingle sets for the candidates only, and verify each neighbourhood with exact
   Jaccard similarity.

No step outputs all pairs in a group: a comparison emits at most one edge per set. A neighbourhood
too large for one task is split into blocks, and its most central set (the pivot) is replicated to
each block. Sets connected to the pivot are marked as settled, so a dense cluster of any size needs
one pass. Each remaining set is sent only to the blocks that contain its candidates, so a long chain
of revisions needs only a few block comparisons per set.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from depositcast.llm.chosen_path import ChosenPathSearch, find_candidate_edges
from depositcast.llm.documents import (
    DOC_KEY_SCHEMA,
    ROW_KEY,
    keep_one_per_group,
    row_key,
    select_texts,
)
from depositcast.llm.kernels.batches import group_batches_by_key, split_by_text_size
from depositcast.llm.kernels.bits import mix64
from depositcast.llm.kernels.ragged import Ragged
from depositcast.llm.kernels.similarity import (
    label_components,
    compute_minhash_sketches,
    match_jaccard_pairs,
)
from depositcast.llm.kernels.words import WHITESPACE_SPLIT_TABLE, Words, shingles
from depositcast.operators.components import connected_components
from depositcast.operators.skew import broadcast_if_small, lookup_join
from depositcast.runtime import coalesce_by_size
from depositcast.schemas import BINARY, LONG, build_struct

# Minimum weight of a set, in shingles, when sizing blocks. Also bounds the number of sets per block.
_MIN_SET_WEIGHT = 1024
# A neighbourhood larger than the leaf size is split into up to this many small blocks. More blocks
# are used only if its total weight requires them.
_SMALL_BLOCKS = 16

_SKETCHES_SCHEMA = build_struct(
    DOC_KEY_SCHEMA, n_shingles=LONG, digest=BINARY, sketch=BINARY
)
_EDGES_SCHEMA = build_struct(set_id=LONG, other=LONG)


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their `width`-word shingle sets is at least
    `search.threshold`. A block holds about `block_shingles` shingles, and a task holds two blocks.
    """

    search: ChosenPathSearch = ChosenPathSearch(threshold=0.8)
    width: int = 5
    block_shingles: int = 2**20


def find_near_duplicates(
    docs_df: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    The output columns are `doc_id`, `text_hash`, `n_shingles`, `component_id` (the smallest id in
    the connected component), `group_size` and `leads` (whether the row is the group's leader).

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Every match is verified against
    the full sets of 64-bit shingle hashes.

    A text shorter than the shingle width is treated as one shingle, and long texts are not
    truncated. Null and wordless texts never match. A row with a null id is the leader only if all
    ids in its group are null, and ties between equal ids are broken by text hash. Duplicate rows
    count as copies of each other and get the same result. Extra columns are ignored, and empty
    input produces an empty result.
    """
    sketches_df = coalesce_by_size(
        _compute_sketches(docs_df, settings).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    nonempty_df = sketches_df.filter(col("n_shingles") > 0)
    representative = F.min(
        struct(col("row").alias("set_id"), row_key(), "n_shingles", "sketch")
    )
    deduplicated_df = nonempty_df.groupBy("digest").agg(
        representative.alias("set"), count("*").alias("copies")
    )
    sets_df = coalesce_by_size(deduplicated_df.select("digest", "copies", "set.*"))

    candidate_edges_df = coalesce_by_size(
        find_candidate_edges(sets_df, settings.search)
        .groupBy(_EDGES_SCHEMA.names)
        .count()
    )
    members_df = _build_neighbourhoods(sets_df, candidate_edges_df, settings)
    verified_edges_df = _verify_candidate_edges(
        _load_shingle_sets(docs_df, members_df, settings), candidate_edges_df, settings
    )
    components_df = connected_components(verified_edges_df).toDF("set_id", "component")
    digest_components_df = coalesce_by_size(
        sets_df.select("set_id", "digest", "copies")
        .join(components_df, "set_id", "left")
        .filter(isnotnull("component") | (col("copies") > 1))
        .select("digest", coalesce("component", "set_id").alias("component"))
    )

    labelled_df = lookup_join(
        sketches_df.drop("sketch"), digest_components_df, "digest", "row", "left"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_SCHEMA.names)
    leaders_df = coalesce_by_size(
        labelled_df.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"), count("*").alias("group_size"))
    )
    leader = coalesce("leader", sort_key)
    return lookup_join(labelled_df, leaders_df, "component", "row", "left").select(
        *DOC_KEY_SCHEMA.names,
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (leader == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep only the leader row of each `find_near_duplicates` group, preserving all columns."""
    return keep_one_per_group(
        docs_df, find_near_duplicates(docs_df, settings).filter(col("group_size") > 1)
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    word_hashes = Words.of(texts, WHITESPACE_SPLIT_TABLE).hashes()
    return shingles(word_hashes, width, keep_short=True).distinct()[0]


def _serialize_rows(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_bytes()


def _compute_sketches(docs_df: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            sets = _build_shingle_sets(batch["text"], settings.width)
            digests = np.column_stack(
                [sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()]
            )
            sketches = compute_minhash_sketches(sets, settings.search.seed)
            sketch_columns = [
                sets.lengths,
                _serialize_rows(digests),
                _serialize_rows(sketches),
            ]
            yield pa.record_batch(
                batch.select(DOC_KEY_SCHEMA.names).columns + sketch_columns,
                _SKETCHES_SCHEMA.names,
            )

    return select_texts(docs_df).mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def _block_count_agg(condition: Column, settings: NearDedupSettings) -> Column:
    """Return an aggregate for the number of blocks needed by a neighbourhood's sets that match `condition`."""
    total_weight = F.sum(
        when(condition, greatest("n_shingles", lit(_MIN_SET_WEIGHT))).otherwise(0)
    )
    min_blocks = least(
        ceil(count_if(condition) / settings.search.leaf_size), lit(_SMALL_BLOCKS)
    )
    return greatest(ceil(total_weight / settings.block_shingles), min_blocks)


def _build_neighbourhoods(
    sets_df: DataFrame, candidate_edges_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the sets that have a candidate, with their neighbourhood's `pivot` and number of `blocks`.

    The pivot is the member with candidate edges in the most search nodes. It also serves as the
    neighbourhood id.
    """
    components_df = connected_components(
        candidate_edges_df.select(_EDGES_SCHEMA.names)
    ).toDF("set_id", "neighbourhood")
    centrality_df = candidate_edges_df.groupBy("set_id").agg(
        F.sum("count").alias("ties")
    )
    metadata_df = sets_df.select("set_id", ROW_KEY, "n_shingles")
    members_df = coalesce_by_size(
        components_df.join(centrality_df, "set_id").join(metadata_df, "set_id")
    )
    neighbourhoods_df = members_df.groupBy("neighbourhood").agg(
        F.max(struct("ties", "set_id"))["set_id"].alias("pivot"),
        _block_count_agg(lit(True), settings).alias("blocks"),
    )
    joined_df = lookup_join(
        members_df, coalesce_by_size(neighbourhoods_df), "neighbourhood", "set_id"
    )
    return coalesce_by_size(joined_df.drop("neighbourhood", "ties"))


def _load_shingle_sets(
    docs_df: DataFrame, members_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Re-read the members' texts and replace the row key with a `shingles` column."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            sets = _build_shingle_sets(batch["text"], settings.width)
            yield batch.drop_columns("text").append_column("shingles", sets.to_bytes())

    member_texts_df = (
        select_texts(docs_df)
        .select(row_key(), "text")
        .join(broadcast_if_small(members_df), ROW_KEY)
    )
    deduplicated_df = member_texts_df.drop(ROW_KEY).dropDuplicates(["set_id"])
    return coalesce_by_size(
        deduplicated_df.mapInArrow(
            shingle_batches,
            build_struct(deduplicated_df.drop("text").schema, shingles=BINARY),
        )
    )


def _verify_candidate_edges(
    sets_df: DataFrame, candidate_edges_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return verified edges that connect, directly or transitively, every similar pair the search found."""
    is_pivot = col("set_id") == col("pivot")
    set_hash = xxhash64("set_id")
    all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
    assigned_blocks = when(is_pivot, all_blocks).otherwise(
        array(pmod(set_hash, "blocks"))
    )
    intra_block_edges_df = coalesce_by_size(
        _link_tiles(sets_df.withColumn("tile", explode(assigned_blocks)), settings)
    )
    multi_block_df = sets_df.filter(col("blocks") > 1)
    if multi_block_df.isEmpty():
        return intra_block_edges_df

    settled_flag = (is_pivot | col("other").eqNullSafe(col("pivot"))).alias("settled")
    status_df = multi_block_df.drop("shingles").join(
        intra_block_edges_df, "set_id", "left"
    )
    status_df = coalesce_by_size(
        status_df.select("set_id", "pivot", "n_shingles", settled_flag)
    )
    block_counts_df = status_df.groupBy("pivot").agg(
        _block_count_agg(~col("settled"), settings).alias("open_blocks"),
        _block_count_agg(col("settled"), settings).alias("settled_blocks"),
    )
    block_counts_df = coalesce_by_size(block_counts_df.filter(col("open_blocks") > 0))
    if block_counts_df.isEmpty():
        return intra_block_edges_df

    is_settled = col("settled")
    n_open_blocks = col("open_blocks")
    block_id = when(
        is_settled, n_open_blocks + pmod(set_hash, "settled_blocks")
    ).otherwise(pmod(set_hash, n_open_blocks))
    set_blocks_df = lookup_join(
        status_df, block_counts_df, "pivot", "set_id"
    ).withColumn("block", block_id)
    tiled_df = multi_block_df.join(
        _assign_comparison_tiles(set_blocks_df, candidate_edges_df), "set_id"
    ).withColumn("tile", explode("tiles"))
    return intra_block_edges_df.union(_link_tiles(tiled_df, settings))


def _assign_comparison_tiles(
    set_blocks_df: DataFrame, candidate_edges_df: DataFrame
) -> DataFrame:
    """Assign each set the `tiles` in which it is compared with its candidates.

    A tile is the sorted pair of the set's block and a candidate's block. Two sets are candidates if
    they have edges to the same `other`. Pairs of settled sets do not need to be compared.
    """
    is_settled = col("settled")
    block = col("block")
    edge_blocks_df = coalesce_by_size(
        candidate_edges_df.join(set_blocks_df, "set_id").select(
            *_EDGES_SCHEMA.names, is_settled, block
        )
    )
    group_blocks_df = edge_blocks_df.groupBy("other").agg(
        collect_set(block).alias("all_homes"),
        collect_set(when(~is_settled, block)).alias("open_homes"),
    )
    unsettled_groups_df = coalesce_by_size(
        group_blocks_df.filter(array_size("open_homes") > 0)
    )
    target_blocks = when(is_settled, col("open_homes")).otherwise(col("all_homes"))
    block_pairs_df = lookup_join(
        edge_blocks_df, unsettled_groups_df, "other", "set_id"
    ).withColumn("host", explode(target_blocks))
    tile = array(least(block, "host"), greatest(block, "host"))
    return block_pairs_df.groupBy("set_id").agg(collect_set(tile).alias("tiles"))


def _link_tiles(tiled_df: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Compare all pairs of sets in each `tile` of each neighbourhood and return the resulting edges.

    Within a tile, the first set of each connected component is its root, and every other member
    gets an edge to it. The pivot is sorted first, so it is always a root.
    """
    threshold = Fraction(settings.search.threshold).limit_denominator(10**6)

    def compute_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in group_batches_by_key(batches, "tile"):
            set_ids = tile["set_id"].to_numpy()
            sets = Ragged.from_bytes(tile["shingles"], np.uint64)
            root_ids = set_ids[label_components(match_jaccard_pairs(sets, threshold))]
            yield pa.record_batch(
                [set_ids[set_ids != root_ids], root_ids[set_ids != root_ids]],
                _EDGES_SCHEMA.names,
            )

    return (
        tiled_df.select(
            xxhash64("pivot", "tile").alias("tile"), "pivot", "set_id", "shingles"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", col("set_id") != col("pivot"), "set_id")
        .mapInArrow(compute_edges, _EDGES_SCHEMA)
    )
