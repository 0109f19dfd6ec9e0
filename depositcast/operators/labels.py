"""Build conversion labels for active users."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, equal_null, explode, when

from depositcast.days import OUTCOME_WINDOW, DayLike, parse_day, get_week_range
from depositcast.functions.dates import week_start
from depositcast.functions.numbers import to_indicator
from depositcast.functions.tracking import has_conversion
from depositcast.operators.sessions import (
    filter_active_sessions,
    filter_date_range,
    assign_date_windows,
)


def build_conversion_labels(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and active user, with `label` 1 if they converted, else 0."""
    label = F.max(to_indicator(has_conversion())).alias("label")
    return filter_active_sessions(sessions).groupBy(*by, "user_id").agg(label)


def build_last_week_labels(sessions: DataFrame, as_of: DayLike) -> DataFrame:
    """Build labels for the seven days before the run date."""
    return build_conversion_labels(
        filter_date_range(sessions, OUTCOME_WINDOW.before(as_of))
    )


def build_calendar_week_labels(sessions: DataFrame) -> DataFrame:
    """Build labels for every Monday-to-Sunday week in the session log."""
    sessions_with_week = sessions.withColumn(
        "week_start", week_start(col("session_date"))
    )
    return build_conversion_labels(sessions_with_week, ["week_start"])


def assign_predicted_weeks(sessions: DataFrame, weeks: Iterable[DayLike]) -> DataFrame:
    """Return the sessions in the seven days from each start date, tagged with `predicted_week`."""
    windows = {parse_day(week).isoformat(): get_week_range(week) for week in weeks}
    return assign_date_windows(sessions, windows, "predicted_week")


def build_predicted_week_labels(
    sessions: DataFrame, weeks: Iterable[DayLike]
) -> DataFrame:
    """Build labels for the given weeks, which may start on any day and may overlap."""
    return build_conversion_labels(
        assign_predicted_weeks(sessions, weeks), ["predicted_week"]
    )


def find_late_arrival_label_changes(sessions: DataFrame) -> DataFrame:
    """Return the weekly labels that differ depending on whether sessions are assigned to weeks
    by shard date (`session_date`) or by event time (`started_at`)."""
    week_cols = {
        "shard_week": week_start(col("session_date")),
        "start_week": week_start(col("started_at")),
    }
    labels = build_conversion_labels(sessions.withColumns(week_cols), list(week_cols))
    exploded = labels.withColumn(
        "week_start", explode(array_distinct(array(*week_cols)))
    )
    week = col("week_start")
    label_pairs = exploded.groupBy("week_start", "user_id").agg(
        F.max(when(week == col("shard_week"), col("label"))).alias("label_by_shard"),
        F.max(when(week == col("start_week"), col("label"))).alias("label_by_start"),
    )
    return label_pairs.filter(~equal_null("label_by_shard", "label_by_start"))
