"""Confusion matrices updated incrementally as each week's sessions arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from depositcast.functions.numbers import to_indicator
from depositcast.functions.scores import meets_threshold
from depositcast.functions.tracking import has_conversion
from depositcast.operators.labels import assign_predicted_weeks
from depositcast.operators.outcomes import collect_predicted_weeks, get_valid_scores
from depositcast.operators.sessions import filter_active_sessions
from depositcast.operators.skew import broadcast_if_small
from depositcast.runtime import materialize
from depositcast.schemas import CONFUSION, LONG, STRING, build_struct
from depositcast.sources.small import collect_run_keys
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable
from depositcast.streaming.deliveries import (
    deduplicate_stream,
    get_previous_batch_tag,
    build_idempotent_writer,
)

LIVE_CONFUSION = build_struct(build_struct(batch_id=LONG), CONFUSION)
DECISIONS = build_struct(
    batch_id=LONG, user_id=STRING, selected=LONG, predicted_week=STRING
)


def live_confusion(store: Store) -> VersionedTable:
    """Return the confusion matrix table maintained by `evaluate_live`."""
    return store.table("live_confusion", LIVE_CONFUSION)


def evaluate_live(
    sessions: DataFrame, batches: DataFrame, store: Store
) -> DataStreamWriter:
    """Incrementally update the confusion matrix of every score batch.

    Two events can occur per user and week, each at most once. Becoming active adds an actual
    negative. Converting retracts that negative and adds an actual positive.

    Decisions are partitioned by week, so a micro-batch reads only the weeks it affects.
    """
    weeks = collect_predicted_weeks(batches)
    decisions_table = _store_decisions(batches, weeks, store)
    confusion_table = live_confusion(store)
    conversion_flags = when(has_conversion(), lit([False, True])).otherwise(
        lit([False])
    )
    active_sessions_df = filter_active_sessions(assign_predicted_weeks(sessions, weeks))
    first_events_df = deduplicate_stream(
        active_sessions_df.select(
            "predicted_week", "user_id", explode(conversion_flags).alias("converts")
        )
    )

    def update_counts(batch_df: DataFrame, tag: str) -> None:
        events_df = materialize(batch_df)
        decisions_df = decisions_table.read(
            shards=collect_run_keys(events_df, "predicted_week")
        )
        outcomes_df = decisions_df.join(
            broadcast_if_small(events_df), ["predicted_week", "user_id"]
        )
        counts_df = _compute_confusion_deltas(outcomes_df).unionByName(
            confusion_table.read_tagged(get_previous_batch_tag(tag))
        )
        sum_exprs = [F.sum(name).alias(name) for name in CONFUSION.names]
        confusion_table.replace(counts_df.groupBy("batch_id").agg(*sum_exprs), tag)

    return build_idempotent_writer(
        first_events_df, store, "evaluation", confusion_table, update_counts
    )


def _store_decisions(
    batches: DataFrame, weeks: list[date], store: Store
) -> VersionedTable:
    table = store.table("batch_decisions", DECISIONS, ["predicted_week"])
    scores_df = get_valid_scores(batches).filter(
        col("predicted_week").isin(list(map(str, weeks)))
    )
    decisions_df = scores_df.withColumn("selected", to_indicator(meets_threshold()))
    table.replace(decisions_df.hint("rebalance", "predicted_week"), shards=weeks)
    return table


def _compute_confusion_deltas(outcomes_df: DataFrame) -> DataFrame:
    positive_delta = to_indicator(col("converts"))
    selected = col("selected")
    negative_delta = 1 - 2 * positive_delta
    return outcomes_df.select(
        "batch_id",
        (negative_delta * (1 - selected)).alias("tn"),
        (negative_delta * selected).alias("fp"),
        (positive_delta * (1 - selected)).alias("fn"),
        (positive_delta * selected).alias("tp"),
    )
