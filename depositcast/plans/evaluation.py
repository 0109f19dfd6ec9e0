"""Evaluate last week's predictions against the observed conversions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depositcast.days import (
    OUTCOME_WINDOW,
    SCORING_WINDOW,
    DayLike,
    parse_day,
    resolve_run_date,
)
from depositcast.functions.profile import investor_flag, encode_segment
from depositcast.functions.scores import meets_threshold
from depositcast.operators.metrics import compute_classification_metrics
from depositcast.operators.outcomes import label_due_predictions
from depositcast.operators.profiles import get_latest_profiles
from depositcast.operators.sessions import filter_date_range
from depositcast.sources.store import Store
from depositcast.spec import DECISION_THRESHOLD

NO_PROFILE = -1


def evaluate_week(
    sessions: DataFrame,
    store: Store,
    as_of: DayLike | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Evaluate the predictions for the seven days before `as_of` (default: yesterday) and append
    the metrics to the evaluation log. Returns that row, or no rows if no users could be evaluated.

    Must run before the scoring job for the same date, which overwrites these predictions.
    """
    run_date = resolve_run_date("evaluate", as_of)
    labelled_scores = label_due_predictions(
        sessions, store.predictions.read(), run_date
    )
    metrics = compute_classification_metrics(
        labelled_scores.withColumnRenamed("model", "file_name_in_bucket"),
        ["predicted_week"],
        meets_threshold(threshold),
        greatest=["file_name_in_bucket"],
    )
    return store.evaluations.append(metrics, evaluation_tag(run_date))


def evaluate_segments(
    sessions: DataFrame, predictions: DataFrame, as_of: DayLike
) -> DataFrame:
    """Compute the weekly metrics by segment and investor status, as known at scoring time.

    Users with no session in that scoring window are grouped under (-1, -1).
    """
    scoring_date = OUTCOME_WINDOW.before(as_of).first
    user_segments = get_latest_profiles(
        filter_date_range(sessions, SCORING_WINDOW.before(scoring_date))
    ).select(
        "user_id",
        encode_segment(col("user_type")).alias("user_type"),
        investor_flag(col("inversor")).alias("inversor"),
    )
    group_cols = ["user_type", "inversor"]
    labelled_scores = label_due_predictions(sessions, predictions, as_of).join(
        user_segments, "user_id", "left"
    )
    return compute_classification_metrics(
        labelled_scores.fillna(NO_PROFILE, group_cols), group_cols, meets_threshold()
    )


def evaluation_tag(as_of: DayLike) -> str:
    """Return the tag of the evaluation log entry for the given run date."""
    return f"evaluate-{parse_day(as_of)}"
