"""Filtering and flattening of nested session data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    exists,
    hour,
    lit,
    nullif,
    posexplode,
    when,
)

from depositcast import spec
from depositcast.days import DayRange
from depositcast.functions import tracking
from depositcast.schemas import DATE, STRING, build_struct
from depositcast.sources.small import create_literal_df


def is_in_date_range(date_range: DayRange) -> Column:
    """Return whether `session_date` is within the inclusive date range."""
    return col("session_date").between(
        _date_literal(date_range.first), _date_literal(date_range.last)
    )


def filter_date_range(df: DataFrame, date_range: DayRange) -> DataFrame:
    """Filter rows to a date range. The predicate prunes shards at scan time."""
    return df.filter(is_in_date_range(date_range))


def assign_date_windows(
    df: DataFrame, windows: Mapping[str, DayRange], output_col: str
) -> DataFrame:
    """Emit each row once per window that contains its `session_date`, with the window key in
    `output_col`.

    The broadcast side has one row per day and window, regardless of the input size.
    """
    calendar = [(day, key) for key, window in windows.items() for day in window.days()]
    if calendar:
        df = filter_date_range(df, DayRange(min(calendar)[0], max(calendar)[0]))
    schema = build_struct(session_date=DATE, **{output_col: STRING})
    calendar_df = create_literal_df(df.sparkSession, calendar, schema)
    return df.join(broadcast(calendar_df), "session_date")


def filter_identified_sessions(sessions_df: DataFrame) -> DataFrame:
    """Add `user_id` and drop anonymous sessions. An empty string is a valid id."""
    return sessions_df.withColumn("user_id", tracking.get_session_user_id()).dropna(
        subset="user_id"
    )


def filter_active_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return identified sessions with at least one hit; only these count as user activity."""
    return filter_identified_sessions(sessions_df.filter(tracking.count_hits() > 0))


def explode_hits(sessions_df: DataFrame) -> DataFrame:
    """Flatten sessions to one row per hit, including anonymous traffic."""
    hits_df = sessions_df.withColumn("user_id", tracking.get_session_user_id()).select(
        "visit_id",
        "session_date",
        "user_id",
        posexplode("hits").alias("position", "hit"),
    )
    event = col("hit.event_info")
    return hits_df.select(
        "visit_id",
        "session_date",
        (col("position") + 1).alias("hit_no"),
        "user_id",
        tracking.get_hit_section(col("hit")).alias("section"),
        event["event_category"].alias("event_category"),
        event["event_action"].alias("event_action"),
        tracking.is_conversion(event).alias("is_conversion"),
        tracking.is_transfer(event).alias("is_transfer"),
    )


def with_reject_reason(sessions_df: DataFrame) -> DataFrame:
    """Add `reject_reason`, listing the tracked dimensions duplicated in a row, or null if none."""
    duplicate_checks = {
        f"session dimension {index}": tracking.has_duplicate_dimension(
            col("custom_dimensions"), index
        )
        for index in spec.SESSION_DIMENSIONS
    }
    duplicate_checks[f"hit dimension {spec.SECTION_DIMENSION}"] = exists(
        "hits.custom_dimensions",
        lambda dimensions: tracking.has_duplicate_dimension(
            dimensions, spec.SECTION_DIMENSION
        ),
    )
    reasons = [
        when(has_duplicate, f"repeated {name}")
        for name, has_duplicate in duplicate_checks.items()
    ]
    return sessions_df.withColumn(
        "reject_reason", nullif(concat_ws(", ", *reasons), lit(""))
    )


def hourly_traffic(sessions_df: DataFrame) -> DataFrame:
    """Count sessions, hits, transfers and conversions by session start date and hour."""
    return sessions_df.groupBy(
        col("started_at").cast("date").alias("start_date"),
        hour("started_at").alias("start_hour"),
    ).agg(
        count("*").alias("n_sessions"),
        F.sum(tracking.count_hits()).alias("n_hits"),
        F.sum(tracking.count_successful_events(spec.TRANSFER_CATEGORY)).alias(
            "transferencias"
        ),
        F.sum(tracking.count_successful_events(spec.CONVERSION_CATEGORY)).alias("pf"),
    )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
