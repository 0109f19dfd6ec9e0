"""Tests for the tables that batch jobs write to the store, including interruptions and reruns."""

import logging
import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from depositcast import schemas
from depositcast.days import DayRange
from depositcast.operators.features import user_features
from depositcast.operators.sessions import filter_date_range
from depositcast.plans.audience import get_audience_table, export_audience
from depositcast.plans.backfill import backfill_scores, backfill_training_rows
from depositcast.plans.batches import (
    merge_pending_batches,
    get_last_merged_batch_id,
    merge_batch,
)
from depositcast.plans.cycle import run_weekly_cycles
from depositcast.plans.evaluation import evaluate_week
from depositcast.plans.incremental import update_features_incrementally, weekly_features
from depositcast.plans.ingest import load_export, count_stored_rows_by_day
from depositcast.plans.lookup import lookup_predictions
from depositcast.plans.scoring import score_users
from depositcast.plans.training import train_model
from depositcast.queries import jobs, jobs_sql, scores_sql
from depositcast.sources.inputs import InputTables, read_session_export
from depositcast.sources.session_log import SessionLog
from depositcast.sources.store import Store
from tests.builders import hit, session, make_sessions_df, table
from tests.comparing import assert_tables_equal, sorted_rows, run_sql
from tests.stopping import stopped_at


@pytest.fixture
def tables(spark, odd_tables) -> InputTables:
    return InputTables(spark, odd_tables)


@pytest.fixture
def running_store(spark, tmp_path, tables) -> Store:
    """Return a store seeded with the tables of an existing deployment."""
    return Store(
        spark,
        str(tmp_path / "running"),
        registry=tables.registry(),
        trees=tables.trees(),
        predictions=tables.predictions(),
        evaluations=tables.evaluations(),
    )


@pytest.mark.parametrize("job", [train_model, score_users, evaluate_week])
def test_jobs_reject_invalid_date(tables, store, job):
    with pytest.raises(ValueError, match="is not a date"):
        job(tables.sessions(), store, "2024-02-30")


def test_scoring_is_atomic_and_idempotent(tables, running_store):
    with stopped_at("predictions"):
        score_users(tables.sessions(), running_store, "2024-05-06")
    assert running_store.predictions.read().exceptAll(tables.predictions()).isEmpty()

    expected = run_sql(tables.folder, jobs_sql.SCORED_PREDICTIONS)
    for _ in range(2):
        score_users(tables.sessions(), running_store, "2024-05-06")
        assert_tables_equal(running_store.predictions.read(), expected)


def test_scoring_creates_missing_predictions_table(spark, tmp_path, tables):
    for name in ("web_sessions", "model_registry", "model_trees"):
        shutil.copy(tables.path(name), tmp_path)
    active_users_df = user_features(tables.sessions(), "2024-05-06")
    scored_df = jobs.score_users_job(spark, str(tmp_path))
    assert sorted_rows(scored_df, "user_id") == sorted_rows(active_users_df, "user_id")


@pytest.mark.parametrize(
    ("as_of", "problem"),
    [
        ("2024-03-05", "no model trained before 2024-03-05"),
        ("2024-03-25", "has no trees"),
    ],
)
def test_scoring_warns_when_no_model_is_usable(
    tables, running_store, caplog, as_of, problem
):
    with caplog.at_level(logging.WARNING):
        assert problem in score_users(tables.sessions(), running_store, as_of).problem
    assert problem in caplog.text
    unchanged_columns = ("user_id", "model", "predicted_week")
    stored_df = running_store.predictions.read()
    assert sorted_rows(stored_df, *unchanged_columns) == sorted_rows(
        tables.predictions(), *unchanged_columns
    )


def test_scoring_defaults_to_yesterday(tables, running_store):
    week = date.fromisoformat(score_users(tables.sessions(), running_store).week)
    assert date.today() - week in (timedelta(1), timedelta(2))


def test_evaluation_appends_one_row_unless_interrupted(tables, running_store):
    initial_count = tables.evaluations().count()
    with stopped_at("evaluation_log", "2024-05-06"):
        evaluate_week(tables.sessions(), running_store, "2024-05-06")
    assert running_store.evaluations.read().count() == initial_count

    default_threshold_df = evaluate_week(tables.sessions(), running_store, "2024-05-06")
    zero_threshold_df = evaluate_week(
        tables.sessions(), running_store, "2024-05-06", threshold=0.0
    )
    assert zero_threshold_df.first().recall == 1.0
    reopened_store = Store(running_store.spark, running_store.root)
    assert reopened_store.evaluations.read().count() == initial_count + 2
    appended_df = reopened_store.evaluations.read().exceptAll(tables.evaluations())
    assert_tables_equal(appended_df, default_threshold_df.union(zero_threshold_df))


def test_weekly_cycle_resumes_from_first_incomplete_step(tables, running_store):
    def run_cycles():
        return run_weekly_cycles(
            tables.sessions(), running_store, "2024-05-06", "2024-05-20"
        )

    with stopped_at("predictions", "2024-05-06"):
        run_cycles()
    with stopped_at("evaluation_log", "2024-05-13", after_writing=True):
        run_cycles()
    with stopped_at("predictions", "2024-05-13", after_writing=True):
        run_cycles()
    for _ in range(2):
        assert_tables_equal(run_cycles(), run_sql(tables.folder, jobs_sql.WEEKLY_CYCLE))
    assert running_store.evaluations.read().count() == tables.evaluations().count() + 3
    assert len(running_store.predictions.commits()) == 3


def test_lookup_predictions_for_single_user(spark, store):
    # A synthetic SQL injection string, to verify that IDs are only compared as literals.
    injection_id = "x' OR '1'='1"
    rows = [("a", 0.25, "m", "2024-05-06"), ("", float("nan"), "m", "2024-04-29")]
    store.predictions.replace(table(spark, rows, schemas.PREDICTIONS))
    results = [
        tuple(lookup_predictions(store, user).first())[2:]
        for user in ("a", "", injection_id, None)
    ]
    assert results == [
        ("found", 0.25, "2024-05-06", None),
        ("found", None, "2024-04-29", None),
        ("unknown", None, None, f"No data about user {injection_id}"),
        ("missing_id", None, None, "Please insert a user_id"),
    ]


def test_merge_batch_upserts_per_column_and_is_idempotent(spark, store):
    initial_rows = [(1, user, 0.4, "m1", "2024-03-22") for user in "abd"]
    update_rows = [
        (2, u, p, "m2", "2024-03-15")
        for u, p in zip("bbcd", [0.0, 0.0, 0.7, float("nan")])
    ]
    merge_batch(table(spark, initial_rows, schemas.SCORE_BATCHES), store)
    batch_df = table(spark, update_rows, schemas.SCORE_BATCHES)
    expected = [
        ("a", 0.4, "m1", "2024-03-22", "kept"),
        ("b", 0.0, "m2", "2024-03-15", "updated"),
        ("c", 0.7, "m2", "2024-03-15", "inserted"),
        ("d", 0.4, "m2", "2024-03-15", "updated"),
    ]
    assert sorted_rows(merge_batch(batch_df, store)) == expected
    merge_batch(batch_df, store)
    assert sorted_rows(store.predictions.read()) == [row[:4] for row in expected]


def test_merge_pending_batches_resumes_from_first_unmerged_batch(tables, running_store):
    with stopped_at("predictions", "_2"):
        merge_pending_batches(
            tables.score_batches(), running_store, batches_per_write=1
        )
    assert get_last_merged_batch_id(running_store) == -3
    for _ in range(2):
        merge_pending_batches(
            tables.score_batches(), running_store, batches_per_write=2
        )
    assert get_last_merged_batch_id(running_store) == 2**40
    assert len(running_store.predictions.commits()) == 4
    expected = run_sql(tables.folder, jobs_sql.REPLAYED_BATCHES).drop_columns(
        "last_batch_id"
    )
    assert_tables_equal(running_store.predictions.read(), expected)


def test_reloading_a_day_overwrites_its_valid_and_quarantined_rows(spark, store):
    def make_duplicate_dimensions(index: int) -> list[dict]:
        return [{"index": index, "value": None}] * 2

    valid_session = session(
        "2024-01-01",
        "a",
        [hit(), hit()],
        custom_dimensions=make_duplicate_dimensions(7),
    )
    invalid_hits = [hit(), {"custom_dimensions": make_duplicate_dimensions(4)}]
    invalid_session = session(
        "2024-01-02", "b", invalid_hits, custom_dimensions=make_duplicate_dimensions(19)
    )
    load_export(
        make_sessions_df(spark, [valid_session, valid_session, invalid_session]),
        store,
        days_are_mixed=True,
    )

    session_log = SessionLog(store)
    assert_tables_equal(
        session_log.sessions(schema=schemas.SESSIONS),
        make_sessions_df(spark, [valid_session, valid_session]),
    )
    reason = lit("repeated session dimension 19, repeated hit dimension 4")
    rejected_df = make_sessions_df(spark, [invalid_session]).withColumn(
        "reject_reason", reason
    )
    assert_tables_equal(session_log.quarantine(), rejected_df)

    load_export(make_sessions_df(spark, [session("2024-01-02", "b", None)]), store)
    assert sorted_rows(count_stored_rows_by_day(store)) == [
        (date(2024, 1, 1), 2, 0, 4),
        (date(2024, 1, 2), 1, 0, 0),
    ]


def test_rejects_export_with_missing_nested_field(spark, tmp_path):
    path = str(tmp_path / "export")
    pruned_df = table(
        spark, [session("2024-01-01", "a", [hit()])], schemas.SESSION_ACTIVITY
    )
    pruned_df.write.parquet(path)
    with pytest.raises(schemas.SchemaMismatchError, match="hits.page_path is missing"):
        read_session_export(spark, path)


def test_incremental_update_needs_only_new_days_and_does_not_double_count(
    tables, store
):
    sessions_df = tables.sessions()
    update_features_incrementally(sessions_df, store, "2024-04-29")
    new_days_df = filter_date_range(
        sessions_df, DayRange(date(2024, 4, 29), date(2024, 5, 5))
    )
    with stopped_at("weekly_features"):
        update_features_incrementally(new_days_df, store, "2024-05-06")
    update_features_incrementally(sessions_df.limit(0), store, "2024-05-06")
    update_features_incrementally(sessions_df, store, "2024-05-06")
    stored_df = weekly_features(store).read(shards=["2024-05-06"])
    assert_tables_equal(stored_df, user_features(sessions_df, "2024-05-06"))
    assert_tables_equal(
        update_features_incrementally(sessions_df, store, "2024-04-10"),
        user_features(sessions_df, "2024-04-10"),
    )


def test_incremental_update_picks_up_late_arriving_and_refreshed_days(tables, store):
    sessions_df = tables.sessions()
    for cutoff, as_of in (("2024-04-26", "2024-04-29"), ("2024-05-03", "2024-05-06")):
        update_features_incrementally(
            sessions_df.filter(col("session_date") < cutoff), store, as_of
        )
    assert_tables_equal(
        update_features_incrementally(sessions_df, store, "2024-05-06"),
        user_features(sessions_df, "2024-05-06"),
    )

    deleted_days = DayRange(date(2024, 4, 10), date(2024, 4, 20)).days()
    reloaded_df = sessions_df.filter(~col("session_date").isin(deleted_days))
    stale_df = update_features_incrementally(reloaded_df, store, "2024-05-13")
    assert_tables_equal(stale_df, user_features(sessions_df, "2024-05-13"))
    refreshed_df = update_features_incrementally(
        reloaded_df, store, "2024-05-13", refresh=deleted_days
    )
    assert_tables_equal(refreshed_df, user_features(reloaded_df, "2024-05-13"))
    assert sorted_rows(refreshed_df) != sorted_rows(stale_df)


def test_backfill_rerun_overwrites_only_requested_date(tables, store):
    sessions_df = tables.sessions()
    all_rows = sorted_rows(
        backfill_training_rows(sessions_df, store, ["2024-05-06", "2024-05-13"])
    )
    assert (
        sorted_rows(backfill_training_rows(sessions_df, store, ["2024-05-13"]))
        == all_rows
    )
    remaining_rows = sorted_rows(
        backfill_training_rows(sessions_df.limit(0), store, ["2024-05-13"])
    )
    assert (
        remaining_rows
        == [row for row in all_rows if row[0] == "2024-05-06"]
        != all_rows
    )


def test_resumed_score_backfill_writes_only_missing_weeks(tables, running_store):
    weeks = [date(2024, 3, 4) + timedelta(weeks=n) for n in range(12)]
    with stopped_at("score_history", after_writing=True):
        backfill_scores(tables.sessions(), running_store, weeks, weeks_per_write=4)
    history_df = backfill_scores(tables.sessions(), running_store, weeks)
    assert_tables_equal(history_df, run_sql(tables.folder, scores_sql.SCORE_HISTORY))
    assert any("commit=0000000000" in file for file in history_df.inputFiles())


def test_audience_export_overwrites_previous_export(running_store):
    total_users = export_audience(running_store, "2024-04-29", share=1.0).count()
    export_audience(running_store, "2024-04-29", share=0.5)
    exported_rows = get_audience_table(running_store, "2024-04-29").read().collect()
    assert [row.audience_rank for row in exported_rows] == list(
        range(1, (total_users + 1) // 2 + 1)
    )
