"""Streaming session ingestion and hourly traffic aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from depositcast.operators.sessions import hourly_traffic
from depositcast.schemas import DATE, INT, LONG, build_struct
from depositcast.sources.session_log import SessionLog
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable
from depositcast.streaming.deliveries import (
    build_idempotent_writer,
    build_aggregate_writer,
)

HOURLY_TRAFFIC = build_struct(
    start_date=DATE,
    start_hour=INT,
    n_sessions=LONG,
    n_hits=LONG,
    transferencias=LONG,
    pf=LONG,
)


def append_new_sessions(sessions: DataFrame, store: Store) -> DataStreamWriter:
    """Append each distinct session to the session log once, without rejecting invalid rows.

    Deduplication uses the log rather than streaming state, so duplicates may arrive arbitrarily
    late. Run streams with large micro-batches inside `small_scans`, because their scan tasks are
    sized before they reach this writer.
    """
    session_log = SessionLog(store)

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        draft = store.draft(session_log.table)
        session_log.append(session_log.unseen(batch_df, draft), tag, draft)

    return build_idempotent_writer(
        sessions, store, "ingest", session_log.table, append_batch
    )


def hourly_traffic_table(store: Store) -> VersionedTable:
    """Return the hourly counts table maintained by `count_hourly`."""
    return store.table("hourly_traffic", HOURLY_TRAFFIC)


def count_hourly(sessions: DataFrame, store: Store) -> DataStreamWriter:
    """Aggregate traffic by start hour, rewriting the full state (24 rows a day) per micro-batch."""
    return build_aggregate_writer(
        hourly_traffic(sessions), store, "hourly", hourly_traffic_table(store)
    )
