"""Store a corpus as a single array of token IDs with Elias-Fano encoded document boundaries.

    <path>/blocks/   the array split into blocks of a few megabytes, one Parquet row per block
    <path>/parts/    the global start offset of each partition's blocks; written last

A block stores the token IDs of whole documents as little-endian integers of `id_bytes` bytes.
Document offsets are Elias-Fano encoded instead of stored as 64-bit integers. This takes about 12
bits for a 1,000-token document, and `select` can look up any offset without decoding the others.
Parquet is only the container: it lets Spark commit the files on any storage system and lets readers
skip blocks by their `doc_id` range.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from depositcast.llm.documents import select_texts
from depositcast.llm.kernels.elias_fano import EliasFano
from depositcast.llm.kernels.encoding import ID_TYPE, encode_slices
from depositcast.llm.kernels.ragged import Ragged
from depositcast.llm.vocabularies import broadcast_tokenizer
from depositcast.schemas import BINARY, LONG, build_struct
from depositcast.sources.inputs import read_table

_BOUNDARIES_SCHEMA = build_struct(
    size=LONG, low_width=LONG, low_bits=BINARY, high_bits=BINARY, samples=BINARY
)
_ENCODED_SCHEMA = build_struct(
    part=LONG,
    start_in_part=LONG,
    n_tokens=LONG,
    doc_ids=ArrayType(LONG),
    boundaries=_BOUNDARIES_SCHEMA,
    id_bytes=LONG,
    ids=BINARY,
)
BLOCKS_SCHEMA = build_struct(_ENCODED_SCHEMA, first_id=LONG, last_id=LONG)
PARTS_SCHEMA = build_struct(part=LONG, part_start=LONG)
TOKENS_SCHEMA = build_struct(doc_id=LONG, start=LONG, n_tokens=LONG, ids=BINARY)

# Rows are large, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the token IDs in ascending `doc_id` order.

    `path` must not already exist and must be accessible from all executors. Texts are shuffled once
    to range-partition them by `doc_id`.

    A null or empty text encodes to just `end_id`, and a long text is stored in full in a single
    block. Null document IDs sort last. Rows with duplicate IDs are all stored, ordered by text
    hash. Extra columns are ignored, and empty input produces files with no blocks.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for doc_ids, token_ids in encode_slices(batches, tokenizer.value, end_id):
            yield _encode_block(partition_id, tokens_written, doc_ids, token_ids)
            tokens_written += len(token_ids.values)

    # Break ties on the source partition ID so a long run of duplicate rows can span partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    texts_df = select_texts(docs).withColumn("origin", spark_partition_id())
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    id_range = {"first_id": array_min("doc_ids"), "last_id": array_max("doc_ids")}
    blocks_df = sorted_df.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumns(
        id_range
    )
    blocks_df.write.options(**_WRITE_OPTIONS).parquet(f"{path}/blocks")

    # The aggregate has only one row per write task, so an unpartitioned window is fine.
    stored_df = read_table(spark, f"{path}/blocks", BLOCKS_SCHEMA)
    part_sizes_df = stored_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read token files into one row per stored document.

    Returns `doc_id`, `start` (the offset in the global token array), `n_tokens` and `ids` (token
    IDs as little-endian uint32).

    If `between` is set, only documents whose ID is in that inclusive range are located and decoded.
    """
    blocks_df = read_table(spark, f"{path}/blocks", BLOCKS_SCHEMA)
    start_index = lit(0)
    end_index = array_size("doc_ids")
    if between is not None:
        min_id, max_id = between
        blocks_df = blocks_df.where(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )
        start_index = array_size(F.filter("doc_ids", lambda doc_id: doc_id < min_id))
        end_index = array_size(F.filter("doc_ids", lambda doc_id: doc_id <= max_id))
    block_slices_df = blocks_df.join(
        broadcast(read_table(spark, f"{path}/parts", PARTS_SCHEMA)), "part"
    ).select(
        (col("part_start") + col("start_in_part")).alias("start"),
        start_index.alias("first"),
        (end_index - start_index).alias("count"),
        "doc_ids",
        "boundaries",
        "id_bytes",
        "ids",
    )
    return block_slices_df.where(col("count") > 0).mapInArrow(
        _decode_blocks, TOKENS_SCHEMA
    )


def _encode_block(
    partition_id: int, start: int, doc_ids: pa.Array, token_ids: Ragged
) -> pa.RecordBatch:
    id_bytes = 2 if token_ids.values.max() < 2**16 else 4
    columns = [
        [partition_id],
        [start],
        [len(token_ids.values)],
        pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        [EliasFano.encode(token_ids.offsets)._asdict()],
        [id_bytes],
        [token_ids.values.astype(f"<u{id_bytes}").tobytes()],
    ]
    return pa.record_batch(columns, to_arrow_schema(_ENCODED_SCHEMA))


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch[row_index : row_index + 1].to_pylist()
            start_index = block["first"]
            n_docs = block["count"]
            offsets = EliasFano(**block["boundaries"]).select(start_index, n_docs + 1)
            block_tokens = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
            token_ids = Ragged(
                block_tokens[offsets[0] : offsets[-1]].astype(ID_TYPE),
                offsets - offsets[0],
            )
            doc_ids = pa.array(
                block["doc_ids"][start_index : start_index + n_docs], pa.int64()
            )
            starts = block["start"] + offsets[:-1]
            yield pa.record_batch(
                [doc_ids, starts, token_ids.lengths, token_ids.to_bytes()],
                TOKENS_SCHEMA.names,
            )
