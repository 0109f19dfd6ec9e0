"""Queries for feature tables and feature reports built from the session log."""

from pyspark.sql import DataFrame, SparkSession

from depositcast.days import DayLike, get_weekly_dates
from depositcast.operators.conversion_rates import compute_rates_by_feature_value
from depositcast.operators.drift import compute_population_drift
from depositcast.operators.features import labelled_features, user_features
from depositcast.operators.preprocessing import STANDARD_PREPROCESSOR
from depositcast.plans.backfill import backfill_training_rows
from depositcast.plans.incremental import update_features_incrementally, weekly_features
from depositcast.queries import (
    FINAL_RUN_DATE,
    LAST_SCORED_WEEK,
    RUN_DATE,
    TRAINING_DATE,
)
from depositcast.runtime import materialize
from depositcast.sources.inputs import InputTables
from depositcast.sources.store import Store

FIRST_BACKFILL_DATE = "2024-03-11"


def scoring_features(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Return one feature row per user active in the 60 days before the run date."""
    return user_features(InputTables(spark, data_dir).sessions(), as_of)


def training_set(
    spark: SparkSession, data_dir: str, as_of: DayLike = TRAINING_DATE
) -> DataFrame:
    """Return user features from an earlier window, labelled by conversion in the following week."""
    return labelled_features(InputTables(spark, data_dir).sessions(), as_of)


def scoring_matrix(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Return the 17 model inputs for the week's users, with scaling fitted on those users."""
    features = materialize(scoring_features(spark, data_dir, as_of))
    return STANDARD_PREPROCESSOR.fit_transform(features)


def incremental_scoring_features(
    spark: SparkSession,
    data_dir: str,
    start: DayLike = LAST_SCORED_WEEK,
    last: DayLike = FINAL_RUN_DATE,
) -> DataFrame:
    """Compute features incrementally for each week after `start`, reading only its seven new days."""
    sessions = InputTables(spark, data_dir).sessions()
    store = Store.scratch(spark)
    dates = get_weekly_dates(start, last)
    for as_of in dates:
        update_features_incrementally(sessions, store, as_of)
    return weekly_features(store).read(shards=dates[1:])


def backfill_training_sets(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = FIRST_BACKFILL_DATE,
    last: DayLike = FINAL_RUN_DATE,
) -> DataFrame:
    """Backfill point-in-time training rows for every week from `first` to `last`."""
    sessions = InputTables(spark, data_dir).sessions()
    return backfill_training_rows(
        sessions, Store.scratch(spark), get_weekly_dates(first, last)
    )


def conversion_rate_by_feature(
    spark: SparkSession, data_dir: str, as_of: DayLike = TRAINING_DATE
) -> DataFrame:
    """Compute the conversion rate and lift for each feature value in the training set."""
    return compute_rates_by_feature_value(training_set(spark, data_dir, as_of))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    training_date: DayLike = TRAINING_DATE,
    as_of: DayLike = RUN_DATE,
) -> DataFrame:
    """Compute per-feature drift between the training and scoring populations."""
    return compute_population_drift(
        training_set(spark, data_dir, training_date),
        scoring_features(spark, data_dir, as_of),
    )
