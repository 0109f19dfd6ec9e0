"""Conversion rates by user segment and by feature value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, try_divide

from depositcast import spec
from depositcast.functions.dates import week_start
from depositcast.functions.numbers import to_indicator
from depositcast.functions.profile import encode_segment, session_profile
from depositcast.functions.tracking import has_conversion
from depositcast.operators.sessions import filter_active_sessions
from depositcast.runtime import materialize

ALL_SEGMENTS = 0


def compute_weekly_rates_by_segment(sessions: DataFrame) -> DataFrame:
    """Compute the weekly conversion rate of active users, per segment and overall (segment 0).

    Each user is assigned to the segment of their latest profile in that week.
    """
    users = (
        filter_active_sessions(sessions)
        .select(
            week_start(col("session_date")).alias("week_start"),
            "user_id",
            session_profile().alias("profile"),
            to_indicator(has_conversion()).alias("label"),
        )
        # Deduplicate profiles with a hash aggregate so the sort that finds the latest has few rows.
        .groupBy("week_start", "user_id", "profile")
        .agg(F.max("label").alias("label"))
        .groupBy("week_start", "user_id")
        .agg(F.max("profile").alias("profile"), F.max("label").alias("label"))
    )
    segments = array(encode_segment(col("profile.user_type")), lit(ALL_SEGMENTS))
    return _aggregate_conversion_rates(
        users.withColumn("user_type", explode(segments)), "week_start", "user_type"
    )


def compute_rates_by_feature_value(labelled: DataFrame) -> DataFrame:
    """Compute the conversion rate for each value of each feature, and its lift over the overall rate."""
    feature_values = labelled.unpivot(
        "label", list(spec.FEATURES), "feature", "feature_value"
    )
    rates = materialize(
        _aggregate_conversion_rates(feature_values, "feature", "feature_value")
    )
    overall_rate = rates.agg(try_divide(F.sum("n_converted"), F.sum("n_users")))
    return rates.withColumn(
        "lift", try_divide("conversion_rate", overall_rate.scalar())
    )


def _aggregate_conversion_rates(users: DataFrame, *group_cols: str) -> DataFrame:
    return users.groupBy(*group_cols).agg(
        count("*").alias("n_users"),
        F.sum("label").alias("n_converted"),
        (F.sum("label") / count("*")).alias("conversion_rate"),
    )
