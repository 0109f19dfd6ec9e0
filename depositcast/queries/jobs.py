"""Queries that run each production job once on a scratch store seeded from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from depositcast.days import DayLike
from depositcast.operators.job_calls import resolve_calls
from depositcast.operators.predictions import normalise_predictions
from depositcast.operators.preprocessing import clean_labelled_rows
from depositcast.plans.batches import merge_pending_batches, merge_batch
from depositcast.plans.cycle import run_weekly_cycles
from depositcast.plans.evaluation import evaluate_week
from depositcast.plans.ingest import load_export, count_stored_rows_by_day
from depositcast.plans.lookup import lookup_predictions, load_served_predictions
from depositcast.plans.preprocessor import load_preprocessor, publish_preprocessor
from depositcast.plans.recovery import recover_anonymous_sessions
from depositcast.plans.scoring import score_users, train_then_score
from depositcast.plans.training import train_model, write_training_report
from depositcast.queries import FINAL_RUN_DATE, RUN_DATE, TRAINING_DATE
from depositcast.sources.inputs import InputTables
from depositcast.sources.store import Store


def train_model_job(
    spark: SparkSession, data_dir: str, as_of: DayLike = TRAINING_DATE
) -> DataFrame:
    """Train, save and register a forest, and return one row of hold-out metrics and sample sizes."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, registry=tables.registry())
    return train_model(tables.sessions(), store, as_of).drop("n_positive")


def score_users_job(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Score active users with the latest model trained before `as_of` and return all predictions."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(
        spark,
        registry=tables.registry(),
        trees=tables.trees(),
        predictions=tables.predictions(),
    )
    publish_preprocessor(store)
    score_users(tables.sessions(), store, as_of)
    return load_served_predictions(store)


def lookup_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request with the stored probability or the reason it is missing."""
    tables = InputTables(spark, data_dir)
    return lookup_predictions(
        Store.scratch(spark, predictions=tables.predictions()), tables.lookup_requests()
    )


def evaluate_week_job(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Evaluate last week's predictions and return the row appended to the evaluation log."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(
        spark, predictions=tables.predictions(), evaluations=tables.evaluations()
    )
    return evaluate_week(tables.sessions(), store, as_of)


def publish_preprocessor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unfitted preprocessor, reload it and fit it on the training extract."""
    store = Store.scratch(spark)
    publish_preprocessor(store)
    users = clean_labelled_rows(InputTables(spark, data_dir).training_extract())
    preprocessor = load_preprocessor(Store(spark, store.root))
    return preprocessor.fit(users).to_table(spark).drop("feature", "category")


def weekly_cycle_job(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = RUN_DATE,
    last: DayLike = FINAL_RUN_DATE,
) -> DataFrame:
    """Run evaluation then scoring for each week, and return one row per week with both results."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(
        spark,
        registry=tables.registry(),
        trees=tables.trees(),
        predictions=tables.predictions(),
        evaluations=tables.evaluations(),
    )
    publish_preprocessor(store)
    return run_weekly_cycles(tables.sessions(), store, first, last)


def train_then_score_job(
    spark: SparkSession,
    data_dir: str,
    training_date: DayLike = TRAINING_DATE,
    as_of: DayLike = RUN_DATE,
    refit_scaling: bool = True,
) -> DataFrame:
    """Train an initial model, resolve it from the registry, score and return all predictions."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, predictions=tables.predictions())
    publish_preprocessor(store)
    train_then_score(
        tables.sessions(), store, training_date, as_of, refit_scaling=refit_scaling
    )
    return load_served_predictions(store)


def score_with_training_scaling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `train_then_score_job` with the model's training-time scaling, so that a user's
    score does not depend on the other users being scored."""
    return train_then_score_job(spark, data_dir, refit_scaling=False)


def ingest_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session export into daily shards and return daily accepted and quarantined counts."""
    store = Store.scratch(spark)
    load_export(InputTables(spark, data_dir).session_export(), store)
    return count_stored_rows_by_day(store)


def recover_anonymous_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous sessions to the browser's last known user and flag added conversions."""
    sessions = InputTables(spark, data_dir).session_export()
    return recover_anonymous_sessions(sessions, Store.scratch(spark))


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the oldest pending batch and return the predictions with each user's merge outcome."""
    tables = InputTables(spark, data_dir)
    oldest_batch_id = tables.score_batches().agg(F.min("batch_id")).first()[0]
    batch = tables.score_batches().filter(col("batch_id") == lit(oldest_batch_id))
    return merge_batch(batch, Store.scratch(spark, predictions=tables.predictions()))


def replay_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending batches and return the predictions with each user's last batch ID."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, predictions=tables.predictions())
    merge_pending_batches(tables.score_batches(), store)
    return normalise_predictions(store.predictions.read_for_merge()).drop(
        "proba_batch_id"
    )


def plan_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job trigger to an as-of date, shard ranges, week and model, or a reject reason."""
    tables = InputTables(spark, data_dir)
    return resolve_calls(tables.job_triggers(), tables.registry())


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of all training runs, with metrics rounded to four decimals."""
    registry = InputTables(spark, data_dir).registry()
    return write_training_report(Store.scratch(spark, registry=registry))
