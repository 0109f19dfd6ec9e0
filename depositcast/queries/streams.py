"""Queries that replay an input table in micro-batches and run a streaming job to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from depositcast import schemas
from depositcast.days import DayLike
from depositcast.functions.tracking import count_hits
from depositcast.operators.preprocessing import clean_labelled_rows
from depositcast.plans.lookup import load_served_predictions
from depositcast.plans.preprocessor import load_preprocessor
from depositcast.plans.scoring import resolve_current_model
from depositcast.plans.training import load_training_summaries
from depositcast.queries import FINAL_RUN_DATE
from depositcast.runtime import small_scans
from depositcast.sources.inputs import InputTables
from depositcast.sources.session_log import SessionLog
from depositcast.sources.store import Store
from depositcast.streaming import evaluation, features, predictions, sessions, training
from depositcast.streaming.deliveries import run_available_now, replay_table


def stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated sessions to the log and return daily session, visit and hit counts."""
    store = Store.scratch(spark)
    session_stream = _read_session_stream(store, data_dir, schemas.SESSIONS)
    with small_scans(spark):
        run_available_now(sessions.append_new_sessions(session_stream, store))
    return (
        SessionLog(store)
        .sessions()
        .groupBy("session_date")
        .agg(
            count("*").alias("n_sessions"),
            count_distinct("visit_id").alias("n_visits"),
            F.sum(count_hits()).alias("n_hits"),
        )
    )


def stream_hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, hits, transfers and conversions per hour from the session stream."""
    store = Store.scratch(spark)
    run_available_now(
        sessions.count_hourly(_read_session_stream(store, data_dir), store)
    )
    return sessions.hourly_traffic_table(store).read()


def stream_scoring_features(
    spark: SparkSession, data_dir: str, as_of: DayLike = FINAL_RUN_DATE
) -> DataFrame:
    """Upsert the features for the next scoring run from the session stream."""
    store = Store.scratch(spark)
    session_stream = _read_session_stream(store, data_dir)
    run_available_now(features.upsert_live_features(session_stream, store, as_of))
    return features.live_features_table(store, as_of).read()


def stream_score_users(
    spark: SparkSession, data_dir: str, as_of: DayLike = FINAL_RUN_DATE
) -> DataFrame:
    """Upsert user scores from the session stream, with scaling fitted on the training extract."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, registry=tables.registry(), trees=tables.trees())
    model = resolve_current_model(store, as_of)
    scaling = load_preprocessor(store).fit(
        clean_labelled_rows(tables.training_extract())
    )
    if model.problem is None and scaling.saw_rows:
        session_stream = _read_session_stream(store, data_dir)
        run_available_now(
            features.upsert_live_scores(session_stream, store, model, scaling)
        )
    return features.live_scores_table(store, as_of).read()


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed score batches into the predictions table and return the result."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, predictions=tables.predictions())
    score_stream = replay_table(
        store, tables.path("score_batches"), schemas.SCORE_BATCHES
    )
    run_available_now(predictions.merge_arriving_scores(score_stream, store))
    return load_served_predictions(store)


def stream_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one response per streamed lookup request, deduplicating redelivered requests."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, predictions=tables.predictions())
    request_stream = replay_table(
        store, tables.path("lookup_requests"), schemas.LOOKUP_REQUESTS
    )
    run_available_now(predictions.answer_arriving_requests(request_stream, store))
    return predictions.answers_table(store).read().drop("request_date")


def stream_live_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each score batch's confusion matrix as sessions for its predicted week arrive."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark)
    run_available_now(
        evaluation.evaluate_live(
            _read_session_stream(store, data_dir), tables.score_batches(), store
        )
    )
    return evaluation.live_confusion(store).read()


def stream_triggered_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the models trained from the session stream, one per month with complete data."""
    store = Store.scratch(spark)
    training.replay_training(InputTables(spark, data_dir).path("web_sessions"), store)
    return load_training_summaries(store).select(
        *schemas.REGISTRY.names, "n_users", "n_positive"
    )


def _read_session_stream(
    store: Store, data_dir: str, schema: StructType = schemas.SESSION_ACTIVITY
) -> DataFrame:
    return replay_table(
        store, InputTables(store.spark, data_dir).path("web_sessions"), schema
    )
