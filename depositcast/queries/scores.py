"""Reports on production scores: history, explanations, audiences, lookups and drift."""

from pyspark.sql import DataFrame, SparkSession

from depositcast.days import DayLike, get_weekly_dates
from depositcast.operators.drift import compute_week_over_week_drift
from depositcast.operators.lookups import (
    lookup_point_in_time_scores,
    compute_daily_coverage,
)
from depositcast.operators.outcomes import get_valid_scores
from depositcast.operators.predictions import compute_score_freshness
from depositcast.operators.sketches import estimate_score_percentiles
from depositcast.plans.audience import export_audience
from depositcast.plans.backfill import backfill_scores
from depositcast.plans.comparisons import compare_scalings, compare_with_champion
from depositcast.plans.scoring import explain_scores
from depositcast.queries import (
    FINAL_RUN_DATE,
    LAST_SCORED_WEEK,
    NEXT_RUN_DATE,
    RUN_DATE,
    TRAINING_DATE,
)
from depositcast.sources.inputs import InputTables
from depositcast.sources.store import Store

FIRST_BACKFILL_WEEK = "2024-03-04"


def backfill_weekly_scores(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = FIRST_BACKFILL_WEEK,
    last: DayLike = FINAL_RUN_DATE,
) -> DataFrame:
    """Backfill each week's scores using the model that was current in that week."""
    tables = InputTables(spark, data_dir)
    return backfill_scores(
        tables.sessions(), _create_model_store(tables), get_weekly_dates(first, last)
    )


def score_reasons(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Return the three features with the highest contribution to each user's score."""
    tables = InputTables(spark, data_dir)
    return explain_scores(tables.sessions(), _create_model_store(tables), as_of)


def champion_challenger(
    spark: SparkSession, data_dir: str, as_of: DayLike = NEXT_RUN_DATE
) -> DataFrame:
    """Evaluate the champion model and all earlier stored models on the same week's labels."""
    tables = InputTables(spark, data_dir)
    return compare_with_champion(tables.sessions(), _create_model_store(tables), as_of)


def refit_scaling_effect(
    spark: SparkSession,
    data_dir: str,
    as_of: DayLike = RUN_DATE,
    training_date: DayLike = TRAINING_DATE,
) -> DataFrame:
    """Compare each user's score with scaling fitted on the scoring data vs. the training data."""
    tables = InputTables(spark, data_dir)
    return compare_scalings(
        tables.sessions(), _create_model_store(tables), as_of, training_date
    )


def top_audience(
    spark: SparkSession, data_dir: str, week: DayLike = LAST_SCORED_WEEK
) -> DataFrame:
    """Export the top decile of a week's users by conversion score, with their ranks."""
    predictions_df = InputTables(spark, data_dir).predictions()
    return export_audience(Store.scratch(spark, predictions=predictions_df), week)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week score drift."""
    return compute_week_over_week_drift(InputTables(spark, data_dir).score_batches())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per batch, for use as thresholds when sizing audiences."""
    scores_df = get_valid_scores(InputTables(spark, data_dir).score_batches())
    return estimate_score_percentiles(scores_df, ["batch_id"])


def prediction_freshness(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Report the age of served scores and whether they came from the expected model."""
    tables = InputTables(spark, data_dir)
    return compute_score_freshness(tables.predictions(), tables.registry(), as_of)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical request to the latest score as of its request date."""
    tables = InputTables(spark, data_dir)
    return lookup_point_in_time_scores(tables.lookup_requests(), tables.score_batches())


def lookup_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookups that returned a current score, a stale score or no score."""
    tables = InputTables(spark, data_dir)
    return compute_daily_coverage(tables.lookup_requests(), tables.predictions())


def _create_model_store(tables: InputTables) -> Store:
    return Store.scratch(tables.spark, registry=tables.registry(), trees=tables.trees())
