"""Look up user scores for requests. IDs are treated as literal values and matched exactly.

Redelivered requests are deduplicated. Requests can be heavily skewed towards one user ID, so
joins on that key are salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, date_sub, lead, lit, struct, when

from depositcast import spec
from depositcast.days import DAYS_PER_WEEK
from depositcast.functions.numbers import nan_to_null
from depositcast.functions.scores import has_valid_proba
from depositcast.operators.skew import salted_join


def lookup_scores(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per request with its columns, `status`, the stored score and a `message`."""
    scores = predictions.select(
        "user_id", nan_to_null("proba").alias("proba"), "predicted_week"
    )
    return _format_responses(
        _join_distinct_requests(requests, scores), requests.columns
    )


def lookup_single_user(user_id: str | None, predictions: DataFrame) -> DataFrame:
    """Look up one user with a filtered scan instead of a join.

    The result has the same format as `lookup_scores`, with `request_id` 0.
    """
    requested_id = lit(user_id).cast("string")
    matched = predictions.filter(col("user_id") == requested_id).agg(
        lit(0).cast("long").alias("request_id"),
        requested_id.alias("user_id"),
        F.max(nan_to_null("proba")).alias("proba"),
        F.max("predicted_week").alias("predicted_week"),
    )
    return _format_responses(matched, ["request_id", "user_id"])


def _format_responses(matched: DataFrame, request_columns: list[str]) -> DataFrame:
    is_missing_id = col("user_id").isNull()
    is_unmatched = col("predicted_week").isNull()
    unknown_message = concat(lit(spec.UNKNOWN_USER_MESSAGE), "user_id")
    return matched.select(
        *request_columns,
        when(is_missing_id, "missing_id")
        .when(is_unmatched, "unknown")
        .otherwise("found")
        .alias("status"),
        "proba",
        "predicted_week",
        when(is_missing_id, spec.MISSING_ID_MESSAGE)
        .when(is_unmatched, unknown_message)
        .alias("message"),
    )


def get_latest_weekly_scores(batches: DataFrame) -> DataFrame:
    """Return the latest valid score, by `batch_id`, for each user and `predicted_week`."""
    latest_score = F.max(struct("batch_id", "proba", "model")).alias("last")
    scores = (
        batches.filter(has_valid_proba())
        .groupBy("user_id", "predicted_week")
        .agg(latest_score)
    )
    return scores.select("user_id", "last.proba", "last.model", "predicted_week")


def lookup_point_in_time_scores(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Join each request to the user's score for the latest week that had started by request time.

    Each score is valid until the user's next one, so a request matches at most one row. A user
    has at most one score per batch, which bounds the window partition size.
    """
    user_window = Window.partitionBy("user_id").orderBy("predicted_week")
    history = get_latest_weekly_scores(batches).withColumn(
        "until", lead("predicted_week").over(user_window)
    )
    request_date = col("day")
    valid_until = col("until")
    is_effective = (col("predicted_week") <= request_date) & (
        valid_until.isNull() | (request_date < valid_until)
    )
    dated_requests = requests.select(
        "request_id",
        "user_id",
        col("requested_at").cast("date").cast("string").alias("day"),
    )
    return _join_distinct_requests(dated_requests, history, is_effective).drop(
        "day", "until"
    )


def compute_daily_coverage(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count the requests per day that matched a current score, an outdated score or no score."""
    request_date = col("requested_at").cast("date").alias("request_date")
    # Pre-aggregate by day and user so that a hot key contributes only one row per day to the join.
    request_counts = requests.distinct().groupBy(request_date, "user_id").count()
    matched = request_counts.join(
        predictions.select("user_id", "predicted_week"), "user_id", "left"
    )

    has_id = col("user_id").isNotNull()
    week = col("predicted_week")
    freshness_cutoff = date_sub("request_date", DAYS_PER_WEEK - 1).cast("string")
    status_conditions = {
        "n_missing_id": ~has_id,
        "n_unknown": has_id & week.isNull(),
        "n_outdated": week < freshness_cutoff,
        "n_current": week >= freshness_cutoff,
    }
    return matched.groupBy("request_date").agg(
        F.sum("count").alias("n_requests"),
        count("user_id").alias("n_users"),
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in status_conditions.items()
        ],
    )


def _join_distinct_requests(
    requests: DataFrame, scores: DataFrame, condition: Column | None = None
) -> DataFrame:
    return salted_join(
        requests.distinct(),
        scores,
        "user_id",
        "request_id",
        "left",
        condition,
        keys_from=requests,
    )
