"""User profiles (segment, investor status and holdings) over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from depositcast.functions.profile import normalize_portfolio, session_profile
from depositcast.functions.tracking import count_hits, get_session_user_id
from depositcast.operators.sessions import filter_active_sessions

PROFILE_FIELDS = ("user_type", "inversor", "portfolio")


def get_distinct_daily_profiles(sessions_df: DataFrame) -> DataFrame:
    """Return distinct profiles per user and day, with raw portfolios and anonymous traffic."""
    profiles_df = sessions_df.filter(count_hits() > 0).select(
        get_session_user_id().alias("user_id"), session_profile().alias("profile")
    )
    flattened_df = profiles_df.select("user_id", "profile.*")
    return flattened_df.select("fecha", "user_id", *PROFILE_FIELDS).distinct()


def get_latest_profiles(
    sessions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest session's profile per group and user, with the portfolio normalised.

    Nulls in the latest profile are not filled from earlier sessions.
    """
    # max() over a struct uses a sort aggregate, so deduplicate profiles with a hash aggregate
    # first. Spark would optimize that step away if its count were unused.
    grouped = filter_active_sessions(sessions_df).groupBy(
        *group_cols, "user_id", session_profile().alias("profile")
    )
    latest_df = (
        grouped.count()
        .groupBy(*group_cols, "user_id")
        .agg(F.max(struct("profile", "count")).alias("newest"))
        .select(*group_cols, "user_id", "newest.profile.*")
    )
    return latest_df.withColumn("portfolio", normalize_portfolio(col("portfolio")))


def build_profile_history(sessions_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a user's active days with the same profile.

    `valid_to` is the next version's start date, or null for the current version. The window input
    has one row per user and day, so its partition size is bounded by the number of days in the log.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_date")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    profile = struct(*PROFILE_FIELDS)
    daily_df = get_latest_profiles(sessions_df, ["session_date"]).withColumns(
        {
            "starts_run": ~profile.eqNullSafe(lag(profile).over(user_window)),
            "days_left": count("*").over(unbounded_window)
            - row_number().over(user_window)
            + 1,
        }
    )
    return daily_df.filter("starts_run").select(
        "user_id",
        col("session_date").alias("valid_from"),
        lead("session_date").over(user_window).alias("valid_to"),
        *PROFILE_FIELDS,
        (col("days_left") - lead("days_left", default=0).over(user_window)).alias(
            "n_days"
        ),
    )
