"""Streaming upserts into the predictions table and streaming lookups against it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from depositcast.operators.lookups import lookup_scores
from depositcast.operators.predictions import collapse_batches, upsert_scores
from depositcast.operators.skew import broadcast_if_small
from depositcast.runtime import materialize
from depositcast.schemas import DATE, DOUBLE, LONG, STRING, build_struct
from depositcast.sources.small import collect_run_keys
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable
from depositcast.streaming.deliveries import build_idempotent_writer

ANSWERS = build_struct(
    request_id=LONG,
    user_id=STRING,
    status=STRING,
    proba=DOUBLE,
    predicted_week=STRING,
    request_date=DATE,
)


def merge_arriving_scores(scores: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert a stream of score batch rows into the store's predictions table.

    The table records the batch ID of each value, so a duplicate row or a row from an older batch is
    a no-op, regardless of which writer merged the newer one. Each micro-batch reads predictions for
    its own users only and writes only changed rows. The query itself is stateless.
    """
    table = store.predictions

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = materialize(collapse_batches(batch_df))
        merged_df = upsert_scores(table.read_keys(updates_df), updates_df)
        table.upsert(merged_df.filter(col("outcome") != "kept"), tag)

    return build_idempotent_writer(scores, store, "upsert", table, merge_batch)


def answers_table(store: Store) -> VersionedTable:
    """Return the response table of `answer_arriving_requests`, partitioned by request date."""
    return store.table("lookup_answers", ANSWERS, ["request_date"])


def answer_arriving_requests(requests: DataFrame, store: Store) -> DataStreamWriter:
    """Answer each lookup request once, using the predictions current when it first arrives.

    A duplicate request has the same timestamp as the original, so it is detected in that date's
    partition no matter how late it arrives.
    """
    responses_table = answers_table(store)

    def answer_batch(batch_df: DataFrame, tag: str) -> None:
        request_date = col("requested_at").cast(DATE).alias("request_date")
        requests_df = materialize(
            batch_df.select("request_id", "user_id", request_date).distinct()
        )
        answered_df = responses_table.read(
            shards=collect_run_keys(requests_df, "request_date")
        )
        request_ids_df = broadcast_if_small(requests_df.select("request_id"))
        duplicates_df = answered_df.join(request_ids_df, "request_id", "semi")
        responses_df = lookup_scores(
            requests_df, store.predictions.read_keys(requests_df)
        )
        responses_table.append(
            responses_df.join(duplicates_df, "request_id", "anti"), tag
        )

    return build_idempotent_writer(
        requests, store, "lookups", responses_table, answer_batch
    )
