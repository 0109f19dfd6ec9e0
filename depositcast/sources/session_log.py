"""The store's session log, partitioned by day, with a quarantine subpartition for each day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from depositcast.functions.digests import hash_row
from depositcast.operators.skew import can_broadcast
from depositcast.runtime import materialize, small_scans
from depositcast.schemas import BINARY, SESSION_ACTIVITY, SESSIONS, STRING, build_struct
from depositcast.sources.small import collect_run_keys
from depositcast.sources.store import Store
from depositcast.sources.versioned import PendingAppend

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Repartition by day if the input partitioning would average fewer rows per file than this.
_MIN_ROWS_PER_FILE = 200
# Limit for the single-pass write: rows with a shared key are written twice and add to each task's sort.
_MAX_SHARED_KEY_FRACTION = 0.05


class SessionLog:
    """Sessions partitioned as `session_date=<day>/status=<accepted or quarantined>`.

    Keeping both statuses in one date partition lets a single write atomically replace a day's accepted
    and quarantined rows. Each row is stored with a `digest` (row hash) used for deduplication.
    """

    def __init__(self, store: Store):
        schema = build_struct(
            SESSIONS, digest=BINARY, reject_reason=STRING, status=STRING
        )
        self.table = store.table("session_log", schema, ["session_date", "status"])

    def sessions(
        self,
        days: Collection[date] | None = None,
        schema: StructType = SESSION_ACTIVITY,
    ) -> DataFrame:
        """Read the accepted sessions, optionally restricted to the given days."""
        df = self.table.read(days, build_struct(schema, status=STRING))
        return df.filter(col("status") == ACCEPTED).drop("status")

    def quarantine(self) -> DataFrame:
        """Read the rejected sessions, with all session fields and their `reject_reason`."""
        return (
            self.table.read()
            .filter(col("status") == QUARANTINED)
            .drop("status", "digest")
        )

    def replace_days(self, validated_df: DataFrame) -> None:
        """Overwrite the date partitions present in `validated_df`, quarantining rows that have a
        `reject_reason`."""
        with small_scans(validated_df.sparkSession):
            self.table.replace(_with_status(_with_digest(validated_df)), "load")

    def unseen(
        self, sessions_df: DataFrame, pending: PendingAppend | None = None
    ) -> DataFrame:
        """Return the distinct sessions that are in neither the log nor `pending`, with their `digest`,
        partitioned for `append`.

        Duplicates have the same visit key (IDs, date and start time), so a session with a unique key
        is new and needs no shuffle. Only sessions with a shared key are shuffled and compared by
        digest. Stored hits and other days' partitions are never read.

        `sessions_df` is scanned once for its keys and once for each of these two groups. Passing an
        empty `pending`, which must then be passed to `append`, can save a scan: unique-key sessions
        are written to it in the same pass that separates out the rest.
        """
        partition_id = spark_partition_id().alias("task")
        incoming_keys_df = materialize(
            sessions_df.select(_visit_key_hash(), "session_date", partition_id)
        )
        existing_df = self.table.read(
            collect_run_keys(incoming_keys_df, "session_date")
        ).select(_visit_key_hash(), "digest")
        all_keys_df = incoming_keys_df.select("visit").union(
            existing_df.select("visit")
        )
        shared_keys_df = materialize(
            all_keys_df.groupBy("visit").count().filter(col("count") > 1)
        )

        if not can_broadcast(shared_keys_df):
            return _filter_new_sessions(_with_digest(sessions_df), existing_df)
        existing_df = existing_df.join(broadcast(shared_keys_df), "visit", "semi")
        stats = _compute_write_stats(incoming_keys_df, shared_keys_df)
        if stats.arrived < _MIN_ROWS_PER_FILE * stats.files:
            return _filter_new_sessions(_with_digest(sessions_df), existing_df)

        def join_shared_keys(how: str) -> DataFrame:
            joined_df = sessions_df.select("*", _visit_key_hash()).join(
                broadcast(shared_keys_df), "visit", how
            )
            return _with_digest(joined_df.drop("visit"))

        if (
            pending is not None
            and 0 < stats.shared <= _MAX_SHARED_KEY_FRACTION * stats.arrived
        ):
            excluded_df = pending.write(
                _mark_accepted(join_shared_keys("left")), col("count").isNotNull()
            )
            return _filter_new_sessions(
                excluded_df.drop("reject_reason", "status"), existing_df
            )
        return join_shared_keys("anti").unionByName(
            _filter_new_sessions(join_shared_keys("semi"), existing_df)
        )

    def append(
        self, sessions_df: DataFrame, tag: str, pending: PendingAppend | None = None
    ) -> None:
        """Append the output of `unseen`, and any rows in `pending`, as accepted sessions."""
        self.table.append(_mark_accepted(sessions_df), tag, pending)


def repartition_by_day(sessions_df: DataFrame) -> DataFrame:
    """Rebalance by `session_date` so that each day is written to few files; large days are still
    split across tasks."""
    return sessions_df.hint("rebalance", "session_date")


def _visit_key_hash() -> Column:
    return xxhash64("visit_id", "visitor_id", "session_date", "started_at").alias(
        "visit"
    )


def _compute_write_stats(incoming_keys_df: DataFrame, shared_keys_df: DataFrame) -> Row:
    """Count incoming rows (`arrived`), approximate output `files` without a shuffle, and rows with a
    `shared` key. These statistics affect only the write strategy, never the rows written.
    """
    stats_df = incoming_keys_df.unionByName(
        shared_keys_df, allowMissingColumns=True
    ).agg(
        count("task").alias("arrived"),
        approx_count_distinct(
            when(col("task").isNotNull(), struct("task", "session_date"))
        ).alias("files"),
        zeroifnull(F.sum("count")).alias("shared"),
    )
    return stats_df.first()


def _filter_new_sessions(sessions_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate by digest, drop sessions already in `existing_df` and repartition by day."""
    deduplicated_df = sessions_df.dropDuplicates(["digest"])
    return repartition_by_day(deduplicated_df.join(existing_df, "digest", "anti"))


def _with_digest(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn("digest", hash_row(SESSIONS.names))


def _mark_accepted(sessions_df: DataFrame) -> DataFrame:
    return _with_status(sessions_df.withColumn("reject_reason", lit(None).cast(STRING)))


def _with_status(validated_df: DataFrame) -> DataFrame:
    status = when(col("reject_reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    return validated_df.withColumn("status", status)
