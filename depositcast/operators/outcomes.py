"""Join predictions to observed conversion labels.

Users who were inactive in the predicted week are excluded rather than counted as negatives.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, when

from depositcast.days import OUTCOME_WINDOW, DAYS_PER_WEEK, DayLike
from depositcast.functions.dates import parse_strict_date
from depositcast.functions.scores import has_valid_proba
from depositcast.operators.labels import (
    build_last_week_labels,
    build_predicted_week_labels,
)
from depositcast.sources.small import collect_run_keys


def is_due_for_evaluation(as_of: DayLike) -> Column:
    """Return whether a prediction is for the week that ended just before `as_of`."""
    return col("predicted_week") == OUTCOME_WINDOW.before(as_of).first.isoformat()


def label_due_predictions(
    sessions: DataFrame, predictions: DataFrame, as_of: DayLike
) -> DataFrame:
    """Add `label` to last week's valid predictions, keeping only users active in that week."""
    due_predictions = predictions.filter(
        is_due_for_evaluation(as_of) & has_valid_proba()
    )
    return due_predictions.join(build_last_week_labels(sessions, as_of), "user_id")


def get_valid_scores(batches: DataFrame) -> DataFrame:
    """Return the batch rows with a valid probability, dropping duplicates from retried writes."""
    return batches.filter(has_valid_proba()).distinct()


def collect_predicted_weeks(scores: DataFrame) -> list:
    """Collect the distinct `predicted_week` values that parse as valid dates."""
    weeks = scores.select("predicted_week").distinct()
    return collect_run_keys(
        weeks, parse_strict_date(col("predicted_week")).alias("week")
    )


def label_batch_scores(sessions: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `label` to each valid score, keeping only users active in the predicted week.

    The weeks are collected first so that only the matching dates of the session log are read.
    """
    labels = build_predicted_week_labels(sessions, collect_predicted_weeks(batches))
    return get_valid_scores(batches).join(labels, ["predicted_week", "user_id"])


def label_batch_scores_by_age(
    sessions: DataFrame, batches: DataFrame, max_age_weeks: int
) -> DataFrame:
    """Label each valid score against its predicted week and the next `max_age_weeks` weeks.

    Works like `label_batch_scores`, with the week offset in `age_weeks`.
    """
    week_offsets = explode(sequence(lit(0), lit(max_age_weeks)))
    label_week = date_add(
        parse_strict_date(col("predicted_week")), col("age_weeks") * DAYS_PER_WEEK
    )
    scores = get_valid_scores(batches).withColumn("age_weeks", week_offsets)
    shifted_scores = scores.withColumn("predicted_week", label_week.cast("string"))
    weeks = {
        week + timedelta(weeks=age)
        for week in collect_predicted_weeks(batches)
        for age in range(
            min(max_age_weeks, (date.max - week).days // DAYS_PER_WEEK) + 1
        )
    }
    return shifted_scores.join(
        build_predicted_week_labels(sessions, weeks), ["predicted_week", "user_id"]
    )


def compute_evaluation_coverage(
    sessions: DataFrame, predictions: DataFrame, as_of: DayLike
) -> DataFrame:
    """Count users by score state and last week's outcome, to show which users the weekly
    evaluation excludes."""
    users = predictions.join(build_last_week_labels(sessions, as_of), "user_id", "full")
    score_state = (
        when(col("predicted_week").isNull(), "none")
        .when(~is_due_for_evaluation(as_of), "other_week")
        .when(has_valid_proba(), "due")
        .otherwise("invalid")
    )
    label = col("label")
    outcome = (
        when(label == 1, "converted").when(label == 0, "active").otherwise("inactive")
    )
    return users.groupBy(
        score_state.alias("score_state"), outcome.alias("outcome")
    ).agg(count("*").alias("n_users"))
