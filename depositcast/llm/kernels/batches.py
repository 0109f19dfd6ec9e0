"""Recutting the Arrow batches that a task receives."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from depositcast.llm.kernels.ragged import Ragged

# Arrays over this much text stay in the processor's cache.
MAX_SLICE_BYTES = 2**19


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `max_bytes` of `text`; a longer text stands alone."""
    for batch in batches:
        offsets = Ragged.from_bytes(batch["text"]).offsets
        first = 0
        while first < len(batch):
            fitting = (
                np.searchsorted(offsets, offsets[first] + max_bytes, side="right") - 1
            )
            end = max(int(fitting), first + 1)
            yield batch[first:end]
            first = end


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch per value of a numeric column by which the rows are sorted."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            values, firsts = np.unique(batch[key].to_numpy(), return_index=True)
            for value, (start, end) in zip(
                values, pairwise([*firsts.tolist(), len(batch)])
            ):
                yield value, batch[start:end]

    for _, parts in groupby(runs(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])
