"""Model quality reports that evaluate scores against actual conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depositcast.days import DayLike, get_weekly_dates
from depositcast.functions.numbers import to_indicator
from depositcast.functions.scores import meets_threshold
from depositcast.operators import metrics
from depositcast.operators.calibration import (
    calibrate,
    fit_isotonic_map,
    compute_reliability_bins,
)
from depositcast.operators.outcomes import (
    label_batch_scores_by_age,
    label_batch_scores,
    compute_evaluation_coverage,
    label_due_predictions,
)
from depositcast.operators.registry import compute_model_health
from depositcast.operators.sketches import estimate_auc
from depositcast.operators.uncertainty import compute_auc_intervals
from depositcast.plans.comparisons import backtest_retraining
from depositcast.plans.evaluation import evaluate_segments
from depositcast.queries import LAST_SCORED_WEEK, NEXT_RUN_DATE, RUN_DATE, TRAINING_DATE
from depositcast.sources.inputs import InputTables
from depositcast.sources.store import Store

BACKTEST_TRAINING_DATES = ("2024-04-01", TRAINING_DATE)
FIRST_BACKTEST_WEEK = "2024-04-08"

_BATCH_GROUP_KEYS = ("batch_id",)


def prediction_outcomes(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Return the previous week's predictions joined with each user's actual label."""
    tables = InputTables(spark, data_dir)
    return label_due_predictions(tables.sessions(), tables.predictions(), as_of).select(
        "user_id",
        col("proba").alias("predicted_value"),
        col("label").alias("true_value"),
        to_indicator(meets_threshold()).alias("prediction"),
        "model",
        "predicted_week",
    )


def metrics_by_segment(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Compute weekly evaluation metrics by customer segment and investor status."""
    tables = InputTables(spark, data_dir)
    return evaluate_segments(tables.sessions(), tables.predictions(), as_of)


def evaluation_coverage(
    spark: SparkSession, data_dir: str, as_of: DayLike = RUN_DATE
) -> DataFrame:
    """Count users included in or excluded from the weekly evaluation (e.g. unscored converters)."""
    tables = InputTables(spark, data_dir)
    return compute_evaluation_coverage(tables.sessions(), tables.predictions(), as_of)


def evaluate_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each score batch against its predicted week's labels."""
    labelled_df = _load_labelled_batch_scores(spark, data_dir).withColumnRenamed(
        "model", "file_name_in_bucket"
    )
    metadata_columns = ["file_name_in_bucket", "predicted_week"]
    return metrics.compute_classification_metrics(
        labelled_df, _BATCH_GROUP_KEYS, meets_threshold(), metadata_columns
    )


def score_decay(
    spark: SparkSession, data_dir: str, max_age_weeks: int = 3
) -> DataFrame:
    """Evaluate each score batch on its predicted week and subsequent weeks. Lookups serve a score
    until it is replaced, so this measures how performance degrades with score age."""
    tables = InputTables(spark, data_dir)
    labelled_df = label_batch_scores_by_age(
        tables.sessions(), tables.score_batches(), max_age_weeks
    )
    return metrics.compute_classification_metrics(
        labelled_df, [*_BATCH_GROUP_KEYS, "age_weeks"], meets_threshold()
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC and precision-recall curve points for each score batch."""
    return metrics.compute_threshold_curve(
        _load_labelled_batch_scores(spark, data_dir), _BATCH_GROUP_KEYS
    ).drop("f1_score")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score batch's F1-maximising threshold and its F1 at the default threshold."""
    return metrics.find_best_thresholds(
        _load_labelled_batch_scores(spark, data_dir), _BATCH_GROUP_KEYS
    )


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversions, lift and cumulative gain by score decile for each score batch."""
    return metrics.compute_decile_lift(
        _load_labelled_batch_scores(spark, data_dir), _BATCH_GROUP_KEYS
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% AUC confidence interval per score batch to distinguish decay from noise."""
    return compute_auc_intervals(
        _load_labelled_batch_scores(spark, data_dir), _BATCH_GROUP_KEYS
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score batch's AUC to within 0.001 without sorting its scores."""
    return estimate_auc(_load_labelled_batch_scores(spark, data_dir), _BATCH_GROUP_KEYS)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed conversion rates in ten bins per batch."""
    return compute_reliability_bins(
        _load_labelled_batch_scores(spark, data_dir), _BATCH_GROUP_KEYS
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from scores to conversion probabilities for each model."""
    return fit_isotonic_map(_load_labelled_batch_scores(spark, data_dir))


def calibrated_predictions(
    spark: SparkSession, data_dir: str, as_of: DayLike = LAST_SCORED_WEEK
) -> DataFrame:
    """Return each served score with its probability calibrated on the outcomes known on `as_of`.
    Unlike raw scores, calibrated probabilities can be summed to forecast deposits."""
    predictions_df = InputTables(spark, data_dir).predictions()
    return calibrate(
        predictions_df, _load_labelled_batch_scores(spark, data_dir), as_of
    )


def model_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's holdout metrics with its production metrics."""
    tables = InputTables(spark, data_dir)
    return compute_model_health(tables.registry(), tables.evaluations())


def retraining_backtest(
    spark: SparkSession,
    data_dir: str,
    first: DayLike = FIRST_BACKTEST_WEEK,
    last: DayLike = NEXT_RUN_DATE,
) -> DataFrame:
    """Backtest two monthly models on each subsequent week to measure the benefit of retraining."""
    sessions_df = InputTables(spark, data_dir).sessions()
    store = Store.scratch(spark)
    return backtest_retraining(
        sessions_df, store, BACKTEST_TRAINING_DATES, get_weekly_dates(first, last)
    )


def _load_labelled_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return label_batch_scores(tables.sessions(), tables.score_batches())
