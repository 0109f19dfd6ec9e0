"""Compute exact token counts with vectorised BPE merging.

The pre-tokens of a batch are stored contiguously in flat arrays. On each iteration, all pre-tokens
merge their own lowest-rank pair in parallel. A text's token count is the number of symbols that
remain once merging finishes.
"""

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from depositcast.llm.documents import select_texts
from depositcast.llm.kernels.batches import split_by_text_size
from depositcast.llm.kernels.encoding import (
    ENCODING_SLICE_BYTES,
    Encoder,
    get_cached_encoder,
)
from depositcast.llm.kernels.merging import VectorizedBpeMerger, require_byte_level_bpe
from depositcast.llm.kernels.ragged import Ragged
from depositcast.llm.vocabularies import broadcast_tokenizer
from depositcast.schemas import LONG, build_struct

TOKEN_COUNTS_SCHEMA = build_struct(doc_id=LONG, n_bytes=LONG, n_tokens=LONG)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the `doc_id`, UTF-8 text size (`n_bytes`) and token count (`n_tokens`) of each row.

    Counts match the `tokenizers` library for a byte-level BPE file, with no tokens added and no
    truncation; a special token that appears in the text counts as one token. Other tokenizer types
    are rejected. Runs in a single pass with no shuffle.

    A null or empty text has zero tokens, and long texts are counted in full. Null IDs and duplicate
    rows each produce an output row, extra columns are ignored, and empty input produces an empty
    result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    require_byte_level_bpe(json.loads(tokenizer.value["definition"]))

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, ENCODING_SLICE_BYTES):
            encoder = get_cached_encoder(tokenizer.value, _build_bpe_encoder)
            count_columns = (
                Ragged.from_bytes(batch["text"]).lengths,
                encoder.encode(batch["text"]).lengths,
            )
            yield pa.record_batch(
                [batch["doc_id"], *count_columns], TOKEN_COUNTS_SCHEMA.names
            )

    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(count_partition_tokens, TOKEN_COUNTS_SCHEMA)
    )


def _build_bpe_encoder(definition: str) -> Encoder:
    return Encoder(definition, VectorizedBpeMerger(definition).encode)
