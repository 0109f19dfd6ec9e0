"""Test session log ingestion: task sizes, source scan counts and exactly-once appends."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, udf

from depositcast import runtime, schemas
from depositcast.plans.ingest import load_export
from depositcast.sources.inputs import read_session_export
from depositcast.sources.session_log import SessionLog
from depositcast.streaming.deliveries import run_available_now, watch_folder
from depositcast.streaming.sessions import append_new_sessions
from tests.builders import (
    hit,
    session,
    make_sessions_df,
    write_parquet,
    write_wide_sessions,
)
from tests.comparing import assert_tables_equal
from tests.stopping import stopped_at


def test_large_export_is_loaded_in_small_partitions(spark, tmp_path, store, one_core):
    write_wide_sessions(tmp_path / "export.parquet", megabytes=20)
    export_df = read_session_export(spark, str(tmp_path / "export.parquet"))
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    load_export(export_df, store)
    stored_df = SessionLog(store).sessions(schema=schemas.SESSIONS)
    assert len(stored_df.inputFiles()) == 3
    assert spark.conf.get(runtime.MAX_PARTITION_BYTES_KEY) == original_max_bytes
    assert_tables_equal(stored_df, export_df)


def make_sessions(start_id: int, count: int = 2000) -> list[dict]:
    return [
        session(f"2024-01-0{1 + visit_id % 2}", "a", [hit()], visit_id=visit_id)
        for visit_id in range(start_id, start_id + count)
    ]


def assert_stored_exactly_once(store, rows: list[dict]) -> None:
    """Assert that the log holds exactly the distinct rows, with no extra rows in its directory."""
    expected_df = make_sessions_df(store.spark, rows).distinct()
    log = SessionLog(store)
    assert_tables_equal(log.sessions(schema=schemas.SESSIONS), expected_df)
    assert store.spark.read.parquet(log.table.path).count() == expected_df.count()


def test_batch_with_some_duplicates_is_scanned_twice(spark, tmp_path, store):
    rows = make_sessions(0)
    edge_cases = [rows[0] | {name: None} for name in schemas.SESSIONS.names]
    edge_cases += [rows[0] | {"hits": hits} for hits in ([], [None], [{}])] + [{}]
    batch_rows = [*rows, *rows[:20], *edge_cases, *edge_cases]
    write_parquet(tmp_path / "arrivals" / "0.parquet", batch_rows, schemas.SESSIONS)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    stream_df = watch_folder(spark, str(tmp_path / "arrivals"), schemas.SESSIONS)
    run_available_now(
        append_new_sessions(stream_df.filter(count_read("visit_id")), store)
    )
    assert_stored_exactly_once(store, batch_rows)
    assert rows_read.value == 2 * len(batch_rows)


def test_staged_rows_are_visible_only_after_append_commits(spark, tmp_path, store):
    def ingest() -> None:
        stream_df = watch_folder(spark, str(tmp_path / "arrivals"), schemas.SESSIONS)
        run_available_now(append_new_sessions(stream_df, store))

    write_parquet(
        tmp_path / "arrivals" / "0.parquet", make_sessions(0), schemas.SESSIONS
    )
    ingest()
    write_parquet(
        tmp_path / "arrivals" / "1.parquet", make_sessions(1990), schemas.SESSIONS
    )
    with stopped_at("session_log", "-1"):
        ingest()
    assert len(list(Path(store.root).glob("drafts/*"))) == 1
    assert_stored_exactly_once(store, make_sessions(0))

    with stopped_at("session_log", "-1", after_writing=True):
        ingest()
    ingest()
    assert_stored_exactly_once(store, make_sessions(0) + make_sessions(1990))


def test_append_failure_after_staging_commits_nothing(spark, store):
    log = SessionLog(store)
    batch_rows = make_sessions(0) + make_sessions(0, 10)
    batch_df = make_sessions_df(spark, batch_rows).coalesce(1)
    staging = store.draft(log.table)
    failing_df = log.unseen(batch_df, staging).withColumn(
        "device", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        log.append(failing_df, "only", staging)
    assert log.sessions().isEmpty() and not log.table.has("only")

    staging = store.draft(log.table)
    log.append(log.unseen(batch_df, staging), "only", staging)
    assert_tables_equal(
        log.sessions(schema=schemas.SESSIONS), make_sessions_df(spark, make_sessions(0))
    )


def test_duplicate_export_is_not_written_again(spark, store):
    log = SessionLog(store)
    batch_df = make_sessions_df(spark, make_sessions(0)).coalesce(1)
    for tag in ("first", "again"):
        staging = store.draft(log.table)
        log.append(log.unseen(batch_df, staging), tag, staging)
    assert not Path(store.root, "drafts").exists()
    assert_stored_exactly_once(store, make_sessions(0))


def test_heavily_duplicated_row_is_deduplicated_before_write(spark, store):
    log = SessionLog(store)
    batch_rows = make_sessions(0) + make_sessions(0, 1) * 300
    staging = store.draft(log.table)
    log.append(
        log.unseen(make_sessions_df(spark, batch_rows).coalesce(1), staging),
        "only",
        staging,
    )
    assert not Path(store.root, "drafts").exists()
    assert_stored_exactly_once(store, batch_rows)


def test_stored_sessions_with_same_key_do_not_block_new_sessions(spark, store):
    log = SessionLog(store)
    same_key_rows = [make_sessions(0, 1)[0] | {"device": device} for device in "ab"]
    for batch_id, rows in enumerate([same_key_rows, make_sessions(1), []]):
        staging = store.draft(log.table)
        log.append(
            log.unseen(make_sessions_df(spark, rows).coalesce(1), staging),
            str(batch_id),
            staging,
        )
    assert_stored_exactly_once(store, same_key_rows + make_sessions(1))
