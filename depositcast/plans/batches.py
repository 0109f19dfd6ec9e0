"""Upsert batches of externally computed scores into the predictions table."""

import re
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depositcast.operators.predictions import collapse_batches, upsert_scores
from depositcast.runtime import materialize
from depositcast.schemas import LATEST_BATCH_IDS
from depositcast.sources.small import collect_run_keys
from depositcast.sources.store import Store

BATCHES_PER_WRITE = 16

_MERGED_THROUGH_TAG_PATTERN = re.compile(r"batches-through_(-?\d+)")


def merge_batch(batch: DataFrame, store: Store) -> DataFrame:
    """Upsert one batch and return the updated predictions with each user's merge `outcome`."""
    merged = materialize(
        upsert_scores(store.predictions.read_for_merge(), collapse_batches(batch))
    )
    store.predictions.replace(merged, "batch")
    return merged.drop(*LATEST_BATCH_IDS.names)


def get_last_merged_batch_id(store: Store) -> int | None:
    """Return the highest batch ID merged by `merge_pending_batches`, or None if there is none."""
    matches = map(_MERGED_THROUGH_TAG_PATTERN.fullmatch, store.predictions.tags())
    return max((int(match[1]) for match in matches if match), default=None)


def merge_pending_batches(
    batches: DataFrame, store: Store, batches_per_write: int = BATCHES_PER_WRITE
) -> None:
    """Upsert all pending batches into the predictions table in batch ID order.

    Several batches are combined into one merge to avoid rewriting the table for each. Each write
    is tagged with its last batch ID, so the data and the high-water mark are committed atomically.
    """
    last_merged_id = get_last_merged_batch_id(store)
    pending = (
        batches
        if last_merged_id is None
        else batches.filter(col("batch_id") > last_merged_id)
    )
    for batch_ids in batched(collect_run_keys(pending, "batch_id"), batches_per_write):
        scores = collapse_batches(
            batches.filter(col("batch_id").between(batch_ids[0], batch_ids[-1]))
        )
        merged = upsert_scores(store.predictions.read_for_merge(), scores)
        store.predictions.replace(merged, f"batches-through_{batch_ids[-1]}")
