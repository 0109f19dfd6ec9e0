"""Pack documents into training sequences of several context lengths.

The method follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to
the smallest tier that fits it, so short documents avoid the attention cost of a long context. Tiers
are packed longest first, with leftover capacity filled from the shorter tiers. Sequences with the
same tier and similar attention cost are then grouped into training steps.

    <path>/sequences/   the token IDs of each sequence and the document pieces it contains
    <path>/schedule/    the step and device of each sequence; written last
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType

from depositcast.llm.documents import select_texts
from depositcast.llm.kernels.encoding import ID_TYPE, encode_slices
from depositcast.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    build_struct_lists,
    gather_slices,
)
from depositcast.llm.vocabularies import broadcast_tokenizer
from depositcast.operators.ranking import with_row_number
from depositcast.schemas import BINARY, LONG, build_struct
from depositcast.sources.inputs import read_table

_PIECES_TYPE = ArrayType(
    build_struct(doc_id=LONG, start=LONG, length=LONG, doc_tokens=LONG, offset=LONG)
)
_PACKED_SCHEMA = build_struct(
    tier=LONG, n_tokens=LONG, attention_cost=LONG, pieces=_PIECES_TYPE, ids=BINARY
)
SEQUENCES_SCHEMA = build_struct(_PACKED_SCHEMA, sequence_id=LONG)
SCHEDULE_SCHEMA = build_struct(sequence_id=LONG, tier=LONG, step=LONG, device=LONG)

_SEQUENCES_PER_BATCH = 256
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing and step scheduling.

    `tiers` lists the context lengths in ascending order. In each training step, each of the
    `devices` receives `device_tokens` tokens, as sequences from a single tier. A task buffers and
    packs about `pool_tokens` tokens at a time.
    """

    tiers: tuple[int, ...] = (256, 1024, 4096)
    devices: int = 8
    device_tokens: int = 16_384
    pool_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not self.tiers or any(
            low >= high for low, high in pairwise((0, *self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.devices < 1 or self.device_tokens < 1:
            raise ValueError("a step needs a device and some tokens")
        if any(self.device_tokens % tier for tier in self.tiers):
            raise ValueError("device_tokens must be a multiple of every tier")


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` in the document at pool index `document`."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackedCorpus:
    """Reader for the output of `pack_documents`. Token IDs are stored as little-endian uint32."""

    spark: SparkSession
    path: str

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its tier, pieces and token IDs.

        The attention cost is the sum of the squared piece lengths, because attention does not cross
        document boundaries.
        """
        return read_table(self.spark, f"{self.path}/sequences", SEQUENCES_SCHEMA)

    def schedule(self) -> DataFrame:
        """Return the `step` (zero-based within the tier) and `device` of each sequence."""
        return read_table(self.spark, f"{self.path}/schedule", SCHEDULE_SCHEMA)

    def pieces(self) -> DataFrame:
        """Return each piece's `start` in its document, `offset` in its sequence and token `ids`."""
        pieces_df = self.sequences().select("sequence_id", inline("pieces"), "ids")
        byte_offset, byte_length = (
            col(name) * ID_TYPE.itemsize for name in ("offset", "length")
        )
        return pieces_df.withColumn(
            "ids", col("ids").substr(byte_offset + 1, byte_length)
        )


def pack_documents(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> PackedCorpus:
    """Tokenize each text, append `end_id`, and write the packed sequences to a new `path`.

    Each token belongs to exactly one piece. Every sequence fills its tier exactly, except the last
    one in each pool. Each task packs its own partition, so texts and token IDs are never shuffled;
    only the sequence costs are shuffled, to build the schedule.

    A null or empty text encodes to just `end_id`, and a text longer than the longest tier is split
    into chunks. Among documents of equal length, the one read last is packed first. Null document
    IDs and duplicate rows are packed like any other row, extra columns are ignored, and empty input
    produces no sequences.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = []
        for encoded in encode_slices(batches, tokenizer.value, end_id):
            pool.append(encoded)
            if (
                sum(len(token_ids.values) for _, token_ids in pool)
                >= settings.pool_tokens
            ):
                yield from _pack_pool(pool, settings.tiers)
                pool = []
        if pool:
            yield from _pack_pool(pool, settings.tiers)

    packed_df = (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, _PACKED_SCHEMA)
    )
    sequences_df = packed_df.withColumn("sequence_id", monotonically_increasing_id())
    sequences_df.write.options(**_WRITE_OPTIONS).parquet(f"{path}/sequences")
    corpus = PackedCorpus(docs.sparkSession, path)
    schedule_balanced_steps(corpus.sequences(), settings).write.parquet(
        f"{path}/schedule"
    )
    return corpus


def schedule_balanced_steps(
    sequences: DataFrame, settings: PackingSettings
) -> DataFrame:
    """Assign each sequence a `step` and a `device`, balancing load to avoid stragglers.

    Sequences are ranked by attention cost within each tier. Each step takes consecutive sequences
    and distributes them across devices in snake order. All steps have the same token count, except
    the last step of each tier.
    """
    costs_df = sequences.select("sequence_id", "tier", "attention_cost")
    ranked_df = with_row_number(
        costs_df, ["tier"], [desc("attention_cost"), "sequence_id"]
    )
    rank = col("position") - 1
    n_devices = settings.devices
    sequences_per_step = (lit(n_devices * settings.device_tokens) / col("tier")).cast(
        "long"
    )
    snake_index = rank % sequences_per_step % (2 * n_devices)
    return ranked_df.select(
        "sequence_id",
        "tier",
        floor(rank / sequences_per_step).alias("step"),
        least(snake_index, 2 * n_devices - 1 - snake_index).alias("device"),
    )


def plan_sequences(
    doc_lengths: Iterable[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the tier and pieces of each sequence, given the document lengths in a pool."""
    pending = _TierQueues(tiers)
    for doc_index, length in enumerate(doc_lengths):
        for start in range(0, length, tiers[-1]):
            pending.route(Piece(min(tiers[-1], length - start), doc_index, start))

    for tier, queue in reversed(list(zip(tiers, pending.queues))):
        while queue:
            pieces, capacity = [], tier
            while capacity and (
                piece := pending.take_whole(capacity) or pending.take_part(capacity)
            ):
                pieces.append(piece)
                capacity -= piece.length
            yield tier, pieces


class _TierQueues:
    """Per-tier queues of pieces not yet packed, each sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = tiers
        self.queues: list[list[Piece]] = [[] for _ in tiers]

    def route(self, piece: Piece) -> None:
        insort(self.queues[bisect_left(self.tiers, piece.length)], piece)

    def take_whole(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits, from the current tier or else from a shorter one."""
        for queue in reversed(self.queues):
            if n_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(n_fitting - 1)
        return None

    def take_part(self, capacity: int) -> Piece | None:
        """Split the shortest piece to fill a gap no whole piece fits, and requeue the remainder."""
        for queue in self.queues:
            if queue:
                piece = queue.pop(0)
                self.route(
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    )
                )
                return piece._replace(length=capacity)
        return None


def _pack_pool(
    pool: Sequence[tuple[pa.Array, Ragged]], tiers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.concat_arrays([doc_ids for doc_ids, _ in pool])
    token_ids = Ragged.concat([token_ids for _, token_ids in pool])
    for plans in batched(
        plan_sequences(token_ids.lengths.tolist(), tiers), _SEQUENCES_PER_BATCH
    ):
        sequence_tiers, piece_lists = zip(*plans)
        lengths, doc_indices, starts = np.array(
            list(chain.from_iterable(piece_lists))
        ).T.copy()
        list_offsets = lengths_to_offsets(list(map(len, piece_lists)))
        piece_tokens = gather_slices(
            token_ids.values, token_ids.offsets[doc_indices] + starts, lengths
        )
        sequence_tokens = Ragged(
            piece_tokens.values, piece_tokens.offsets[list_offsets]
        )
        pieces = build_struct_lists(
            list_offsets,
            doc_id=doc_ids.take(doc_indices),
            start=starts,
            length=lengths,
            doc_tokens=token_ids.lengths[doc_indices],
            offset=piece_tokens.offsets[:-1]
            - np.repeat(sequence_tokens.offsets[:-1], np.diff(list_offsets)),
        )
        costs = Ragged(lengths**2, list_offsets).sums()
        columns = [
            np.array(sequence_tiers),
            sequence_tokens.lengths,
            costs,
            pieces,
            sequence_tokens.to_bytes(),
        ]
        yield pa.record_batch(columns, _PACKED_SCHEMA.names)
