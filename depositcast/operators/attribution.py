"""Attribute anonymous sessions to the user last seen on the same browser."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from depositcast import spec
from depositcast.functions import tracking
from depositcast.functions.dates import week_start
from depositcast.operators.ranking import MAX, SUM, with_running_aggregates
from depositcast.operators.skew import lookup_join
from depositcast.runtime import materialize

_KEY_COL = "_key"


def find_last_seen_users(sessions: DataFrame) -> DataFrame:
    """Return the browser's last seen `user_id` and `n_known_users` as of each anonymous session,
    keyed by `visitor_id` and `started_at`. Sessions with no user seen yet are omitted.

    Empty user ids are ignored, and timestamp ties go to the greatest id. Each browser's history is
    range-partitioned, so a hot key such as a kiosk is spread across tasks.
    """
    user_id = col("user_id")
    started_at = col("started_at")
    visits = materialize(
        sessions.select(
            "visitor_id", "started_at", tracking.get_session_user_id().alias("user_id")
        ).filter(~user_id.eqNullSafe(""))
    )
    first_visits = (
        visits.dropna(subset="user_id")
        .groupBy("visitor_id", "user_id")
        .agg(F.min(started_at).alias("started_at"), lit(True).alias("is_new"))
    )
    timeline = (
        visits.unionByName(first_visits, allowMissingColumns=True)
        .groupBy("visitor_id", "started_at")
        .agg(
            F.max(user_id).alias("user_id"),
            count("is_new").alias("users"),
            bool_or(user_id.isNull()).alias("has_anonymous"),
        )
        .withColumn("seen", when(user_id.isNotNull(), struct(started_at, user_id)))
        .drop("user_id")
    )
    cumulative = with_running_aggregates(
        timeline, ["visitor_id"], ["started_at"], {"seen": MAX, "users": SUM}
    )
    return cumulative.filter(col("has_anonymous") & (col("running_users") > 0)).select(
        "visitor_id",
        "started_at",
        "running_seen.user_id",
        col("running_users").alias("n_known_users"),
    )


def with_attributed_user(sessions: DataFrame) -> DataFrame:
    """Add each session's own or recovered `user_id` and an `is_recovered` flag. Anonymous sessions
    also get `n_known_users`.

    Only anonymous sessions are joined, so the hits of identified sessions are never shuffled.
    """
    session_user_id = tracking.get_session_user_id()
    join_key = struct("visitor_id", "started_at")
    last_seen = find_last_seen_users(sessions).select(
        join_key.alias(_KEY_COL), "user_id", "n_known_users"
    )
    anonymous = sessions.filter(session_user_id.isNull()).withColumn(_KEY_COL, join_key)
    attributed = lookup_join(
        anonymous, materialize(last_seen), _KEY_COL, "visit_id", "left"
    ).select(
        *sessions.columns,
        "user_id",
        col("user_id").isNotNull().alias("is_recovered"),
        zeroifnull("n_known_users").alias("n_known_users"),
    )
    identified = sessions.filter(session_user_id.isNotNull()).withColumns(
        {"user_id": session_user_id, "is_recovered": lit(False)}
    )
    return identified.unionByName(attributed, allowMissingColumns=True)


def summarize_anonymous_conversions(attributed: DataFrame) -> DataFrame:
    """Return one row per anonymous session in an attributed log, with its conversion count as `pf`.

    `adds_conversion` is true if the session converts in a week in which none of the recovered
    user's identified sessions do.
    """
    is_recovered = col("is_recovered")
    user_id = col("user_id")
    week = week_start(col("session_date")).alias("week_start")
    keyed = attributed.withColumn(_KEY_COL, struct(week, user_id))
    missed_weeks = (
        keyed.filter(user_id.isNotNull() & tracking.has_conversion())
        .groupBy(_KEY_COL)
        .agg(bool_and(is_recovered).alias("is_missed"))
        .filter("is_missed")
    )
    output_cols = ["visit_id", "visitor_id", "session_date", "user_id", "n_known_users"]
    anonymous = keyed.filter(is_recovered | user_id.isNull()).select(
        _KEY_COL,
        *output_cols,
        tracking.count_successful_events(spec.CONVERSION_CATEGORY).alias("pf"),
    )
    adds_conversion = (col("pf") > 0) & col("is_missed").isNotNull()
    joined = lookup_join(
        anonymous, materialize(missed_weeks), _KEY_COL, "visit_id", "left"
    )
    return joined.select(*output_cols, "pf", adds_conversion.alias("adds_conversion"))
