"""Tests that streaming jobs match batch results despite failures before and after writes."""

import os
import re
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depositcast import schemas
from depositcast.days import DayRange
from depositcast.operators.features import labelled_features
from depositcast.operators.learners import ForestSettings
from depositcast.operators.preprocessing import (
    STANDARD_PREPROCESSOR,
    clean_labelled_rows,
)
from depositcast.operators.sampling import count_labels
from depositcast.operators.sessions import filter_date_range
from depositcast.plans.batches import merge_pending_batches
from depositcast.plans.scoring import resolve_current_model
from depositcast.plans.training import load_training_summaries
from depositcast.queries import streams_sql
from depositcast.sources.inputs import InputTables
from depositcast.sources.session_log import SessionLog
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable
from depositcast.streaming import evaluation, features, predictions, sessions, training
from depositcast.streaming.deliveries import (
    run_available_now,
    replay_table,
    watch_folder,
)
from tests.builders import hit, session, table, write_parquet
from tests.comparing import assert_tables_equal, sorted_rows, run_sql
from tests.odd_tables import SCHEMAS
from tests.shuffles import get_shuffle_row_counts
from tests.stopping import stopped_at

AS_OF = "2024-05-20"


@pytest.fixture
def tables(spark, odd_tables) -> InputTables:
    return InputTables(spark, odd_tables)


@pytest.fixture
def store(spark, tmp_path, tables) -> Store:
    existing = {
        name: getattr(tables, name)() for name in ("registry", "trees", "predictions")
    }
    return Store(spark, str(tmp_path / "store"), **existing)


@pytest.fixture
def run_with_stops(spark, tmp_path, tables):
    """Stream a table through a job in three micro-batches. Inject a failure before the second
    batch is written and another after it is written, then run the job to completion."""

    def run(table_name: str, job, target: str) -> None:
        rows = pq.read_table(tables.path(table_name))
        source_dir = tmp_path / "arrivals"
        source_dir.mkdir()
        for i in range(3):
            path = source_dir / f"{i}.parquet"
            pq.write_table(rows.take(list(range(i, len(rows), 3))), path)
            os.utime(path, (path.stat().st_mtime - 10 + i,) * 2)

        def run_stream():
            run_available_now(
                job(
                    watch_folder(
                        spark,
                        str(source_dir),
                        SCHEMAS[table_name],
                        files_per_delivery=1,
                    )
                )
            )

        for after_write in (False, True):
            with stopped_at(target, "-1", after_write):
                run_stream()
        run_stream()

    return run


def test_ingest_deduplicates_without_modifying_rows(tables, store, run_with_stops):
    run_with_stops(
        "web_sessions", lambda s: sessions.append_new_sessions(s, store), "session_log"
    )
    stored_df = SessionLog(store).sessions(schema=schemas.SESSIONS)
    assert_tables_equal(stored_df, tables.session_export().distinct())


def test_hourly_counts_match_batch_result(tables, store, run_with_stops):
    run_with_stops(
        "web_sessions", lambda s: sessions.count_hourly(s, store), "hourly_traffic"
    )
    expected = run_sql(tables.folder, streams_sql.HOURLY_TRAFFIC)
    assert_tables_equal(sessions.hourly_traffic_table(store).read(), expected)


def test_live_features_match_batch_result(tables, store, run_with_stops):
    run_with_stops(
        "web_sessions", lambda s: features.upsert_live_features(s, store, AS_OF), AS_OF
    )
    expected = run_sql(tables.folder, streams_sql.LIVE_FEATURES)
    assert_tables_equal(features.live_features_table(store, AS_OF).read(), expected)


def test_live_scores_match_batch_result(tables, store, run_with_stops):
    model = resolve_current_model(store, AS_OF)
    scaling = STANDARD_PREPROCESSOR.fit(clean_labelled_rows(tables.training_extract()))
    run_with_stops(
        "web_sessions",
        lambda s: features.upsert_live_scores(s, store, model, scaling),
        AS_OF,
    )
    expected = run_sql(tables.folder, streams_sql.LIVE_SCORES)
    assert_tables_equal(features.live_scores_table(store, AS_OF).read(), expected)


def test_merges_out_of_order_scores(tables, store, run_with_stops):
    run_with_stops(
        "score_batches",
        lambda s: predictions.merge_arriving_scores(s, store),
        "predictions",
    )
    assert_tables_equal(
        store.predictions.read(), run_sql(tables.folder, streams_sql.MERGED_SCORES)
    )


def test_lookups_match_batch_result(tables, store, run_with_stops):
    run_with_stops(
        "lookup_requests",
        lambda s: predictions.answer_arriving_requests(s, store),
        "answers",
    )
    answers_df = predictions.answers_table(store).read().drop("request_date")
    assert_tables_equal(answers_df, run_sql(tables.folder, streams_sql.STORED_ANSWERS))


def test_live_evaluation_matches_batch_result(tables, store, run_with_stops):
    batches_df = tables.score_batches()
    run_with_stops(
        "web_sessions",
        lambda s: evaluation.evaluate_live(s, batches_df, store),
        "live_confusion",
    )
    expected = run_sql(tables.folder, streams_sql.LIVE_CONFUSION)
    assert_tables_equal(evaluation.live_confusion(store).read(), expected)


def test_lost_checkpoint_does_not_skip_micro_batches(spark, tmp_path, tables, store):
    def append_and_count(checkpoint: str) -> int:
        tables.session_export().write.mode("append").parquet(str(tmp_path / "arrivals"))
        stream_df = watch_folder(spark, str(tmp_path / "arrivals"), schemas.SESSIONS)
        writer = sessions.count_hourly(stream_df, store)
        run_available_now(
            writer.option("checkpointLocation", str(tmp_path / checkpoint))
        )
        return sum(
            n
            for (n,) in sorted_rows(
                sessions.hourly_traffic_table(store).read(), "n_sessions"
            )
        )

    assert 2 * append_and_count("first") == append_and_count("second")


def test_replay_uses_multiple_micro_batches_and_recovers_from_failure(
    spark, tmp_path, tables
):
    partitioned_path = str(tmp_path / "by_day")
    tables.session_export().write.partitionBy("session_date").parquet(partitioned_path)
    for path in (tables.path("web_sessions"), partitioned_path):
        store = Store.scratch(spark)
        with stopped_at("session_log", "-1"):
            run_available_now(
                sessions.append_new_sessions(
                    replay_table(store, path, schemas.SESSIONS), store
                )
            )
        run_available_now(
            sessions.append_new_sessions(
                replay_table(store, path, schemas.SESSIONS), store
            )
        )
        assert len(SessionLog(store).table.commits()) == 3
        assert (
            SessionLog(store).sessions().count()
            == tables.session_export().distinct().count()
        )


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Write rows to a new source file, run the job and return the last DataFrame it wrote."""
    written_dfs = []
    original_write = VersionedTable._write

    def spy_write(target, df, *args):
        written_dfs.append(df)
        return original_write(target, df, *args)

    def run(job, rows: list, schema, age_days: int = 0):
        path = tmp_path / "delivered" / f"{len(written_dfs)}.parquet"
        write_parquet(path, rows, schema)
        os.utime(path, (time.time() - 86_400 * age_days,) * 2)
        run_available_now(job(watch_folder(spark, str(path.parent), schema)))
        return written_dfs[-1]

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    return run


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingests_month_old_file_without_scanning_stored_hits(store, deliver):
    def ingest(users: str, age_days: int):
        rows = [session("2024-01-01", user, [hit()]) for user in users]
        job = partial(sessions.append_new_sessions, store=store)
        return deliver(job, rows, schemas.SESSIONS, age_days)

    ingest("ab", 0)
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(ingest("bcd", 30))
    )
    assert "digest" in scanned_columns and "hits" not in scanned_columns
    assert SessionLog(store).sessions().count() == 4


@pytest.mark.parametrize(("broadcast_bytes", "most_rows"), [(2**20, 8), (-1, 1003)])
def test_shuffles_only_candidate_duplicates(
    spark, store, monkeypatch, broadcast_bytes, most_rows
):
    monkeypatch.setattr(
        "depositcast.operators.skew.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rows = [session("2024-01-01", "a", [hit()], visit_id=i) for i in range(1000)]
    near_duplicates = [
        rows[0] | {"hits": None},
        rows[0] | {"hits": []},
        rows[6] | {"device": "tablet"},
    ]
    log = SessionLog(store)
    log.append(log.unseen(table(spark, rows[:2], schemas.SESSIONS)), "first")

    new_df = log.unseen(
        table(
            spark, [*rows[:6], *rows[5:], *near_duplicates], schemas.SESSIONS
        ).coalesce(2)
    )
    assert len(new_df.collect()) == 1001
    assert max(get_shuffle_row_counts(new_df)) <= most_rows
    log.append(new_df, "second")
    expected = table(spark, rows + near_duplicates, schemas.SESSIONS)
    assert_tables_equal(log.sessions(schema=schemas.SESSIONS), expected)


def test_late_batch_preserves_newer_values_and_writes_only_changed_rows(
    spark, store, deliver
):
    newer = [(9, "a", 0.9, "m9", "2024-05-13"), (9, "b", None, "m9", "2024-05-13")]
    merge_pending_batches(table(spark, newer, schemas.SCORE_BATCHES), store)
    older = [(1, user, 0.1, "m1", "2024-04-08") for user in "ab"]
    deliver(
        partial(predictions.merge_arriving_scores, store=store),
        older,
        schemas.SCORE_BATCHES,
    )
    assert sorted_rows(store.predictions.read().filter("user_id IN ('a', 'b')")) == [
        ("a", 0.9, "m9", "2024-05-13"),
        ("b", 0.1, "m9", "2024-05-13"),
    ]
    assert spark.read.parquet(store.predictions.commits()[-1].path).count() == 1


def test_lookups_read_only_requested_predictions(store, deliver):
    job = partial(predictions.answer_arriving_requests, store=store)
    requests = [(n, datetime(2024, 5, 1), f"u{n}") for n in range(700)]
    assert "EqualTo(user_id,u0)" in get_executed_plan(
        deliver(job, requests[:1], schemas.LOOKUP_REQUESTS)
    )
    bulk_plan = get_executed_plan(deliver(job, requests, schemas.LOOKUP_REQUESTS))
    assert re.search(r"BroadcastHashJoin \[user_id.*LeftSemi", bulk_plan)
    assert predictions.answers_table(store).read().count() == 700


def test_live_evaluation_reads_only_week_partitions_in_micro_batch(
    spark, store, deliver
):
    scores = [(1, "a", 0.9, "m", "2024-05-06"), (2, "a", 0.1, "m", "2024-05-13")]
    batches_df = table(spark, scores, schemas.SCORE_BATCHES)
    job = partial(evaluation.evaluate_live, batches=batches_df, store=store)
    (input_file,) = deliver(
        job, [session("2024-05-07", "a", [hit()])], schemas.SESSIONS
    ).inputFiles()
    assert "predicted_week=2024-05-06" in input_file
    assert sorted_rows(evaluation.live_confusion(store).read()) == [(1, 0, 1, 0, 0)]


def test_training_replay_copies_only_session_date_column(tmp_path, store):
    write_parquet(
        tmp_path / "log.parquet",
        [session("2024-01-01", "a", [hit()])],
        schemas.SESSIONS,
    )
    training.replay_training(str(tmp_path / "log.parquet"), store)
    written_columns = {
        tuple(pq.read_schema(path).names)
        for path in Path(store.root).rglob("*.parquet")
    }
    assert written_columns == {("session_date",)}


def test_training_is_due_once_month_starts_and_window_is_complete():
    def get_due_dates(start: str, end: str) -> list[str]:
        date_range = DayRange(date.fromisoformat(start), date.fromisoformat(end))
        return [day.isoformat() for day in training.get_due_training_dates(date_range)]

    assert get_due_dates("2024-01-24", "2024-04-30") == ["2024-04-01"]
    assert get_due_dates("2024-01-25", "2024-05-01") == ["2024-05-01"]
    assert get_due_dates("2024-01-01", "2024-03-31") == []


def test_trains_each_month_once_on_full_window(spark, tmp_path, typical_tables):
    sessions_df = InputTables(spark, typical_tables).sessions()
    store = Store(spark, str(tmp_path / "new"))
    source_dir = str(tmp_path / "log")

    def append_sessions(start: date, end: date) -> None:
        filter_date_range(sessions_df, DayRange(start, end)).write.mode(
            "append"
        ).parquet(source_dir)

    def run_stream() -> None:
        run_available_now(
            training.train_when_due(
                source_dir, store, ForestSettings(trees=5, max_depth=4)
            )
        )

    append_sessions(date(2024, 1, 1), date(2024, 3, 31))
    run_stream()
    assert store.registry.read().isEmpty()
    append_sessions(date(2024, 4, 1), date(2024, 5, 19))
    with stopped_at("model_registry", "2024-05-01"):
        run_stream()
    run_stream()

    training_dates = ("2024-04-01", "2024-05-01")
    counts = {
        day: count_labels(labelled_features(sessions_df, day)) for day in training_dates
    }
    assert sorted_rows(store.registry.read(), "training_date") == [
        (day,) for day in counts
    ]
    assert sorted_rows(
        load_training_summaries(store), "training_date", "n_users", "n_positive"
    ) == [(day, n[0] + n[1], n[1]) for day, n in counts.items()]


def test_triggered_training_bypasses_mllib_for_large_forests(
    spark, monkeypatch, typical_tables
):
    monkeypatch.setattr("depositcast.operators.learners.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.delattr("depositcast.operators.learners.RandomForestClassifier")
    store = Store.scratch(spark)
    settings = ForestSettings(trees=3, max_depth=4)
    training.replay_training(f"{typical_tables}/web_sessions.parquet", store, settings)
    models = ["prefix-2024-04-01.pkl", "prefix-2024-05-01.pkl"]
    assert sorted_rows(load_training_summaries(store), "file_name_in_bucket") == [
        (m,) for m in models
    ]
    assert store.trees(models).count() == 6
