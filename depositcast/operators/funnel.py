"""Deposit funnel analysis, from start through confirmation to success.

Both passes over a user's history are range-partitioned, so a skewed user such as a kiosk is spread
across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    try_add,
    try_multiply,
    when,
    zeroifnull,
)

from depositcast import spec
from depositcast.functions.dates import week_start
from depositcast.operators.ranking import with_running_max, with_running_min
from depositcast.operators.sessions import filter_identified_sessions

RECOVERY_WINDOW = timedelta(hours=168)


def extract_deposit_steps(sessions: DataFrame) -> DataFrame:
    """Return one row per user and deposit event time (`moment`), with `starts`, `confirms` and
    `succeeds` flags.

    A hit with a null offset uses the session start time. Hits whose offset overflows the timestamp
    range are dropped.
    """
    has_deposit_event = array_contains(
        "hits.event_info.event_category", spec.CONVERSION_CATEGORY
    )
    events_with_offsets = arrays_zip(
        col("hits.offset_ms").alias("offset_ms"), col("hits.event_info").alias("event")
    )
    hits = filter_identified_sessions(sessions.filter(has_deposit_event)).select(
        "user_id", "started_at", inline(events_with_offsets)
    )
    step_actions = {
        "starts": spec.START_ACTION,
        "confirms": spec.CONFIRM_ACTION,
        "succeeds": spec.SUCCESS_ACTION,
    }
    category = col("event.event_category")
    action = col("event.event_action")
    offset = try_multiply(lit(timedelta(milliseconds=1)), zeroifnull("offset_ms"))
    return (
        hits.filter(
            (category == spec.CONVERSION_CATEGORY) & action.isin(*step_actions.values())
        )
        .groupBy("user_id", try_add("started_at", offset).alias("moment"))
        .agg(
            *[
                bool_or(action == step_action).alias(name)
                for name, step_action in step_actions.items()
            ]
        )
        .dropna(subset="moment")
    )


def build_deposit_attempts(
    sessions: DataFrame, horizon: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Return one row per attempt: `user_id`, `opened_at`, `confirmed`, `completed`, `recovered`.

    A start event opens an attempt, which spans sessions until the user's next start or until
    `horizon` elapses, both exclusive. It is completed if a success occurs at or after its first
    confirmation. An incomplete attempt is recovered if a completed one opens less than `horizon`
    after it.
    """
    event_time = col("moment")
    opened_at = col("opened_at")
    completed = col("completed")
    deadline = try_add(opened_at, lit(horizon))

    steps = extract_deposit_steps(sessions).withColumn(
        "opened_at", when(col("starts"), event_time)
    )
    attempt_steps = with_running_max(
        steps, ["user_id"], ["moment"], "opened_at"
    ).filter(event_time < deadline)
    first_confirmation = F.min(when(col("confirms"), event_time))
    last_success = F.max(when(col("succeeds"), event_time))
    attempts = attempt_steps.groupBy("user_id", "opened_at").agg(
        first_confirmation.isNotNull().alias("confirmed"),
        (last_success >= first_confirmation).eqNullSafe(True).alias("completed"),
    )

    flagged = attempts.withColumn("next_completed", when(completed, opened_at))
    backfilled = with_running_min(
        flagged, ["user_id"], [opened_at.desc()], "next_completed"
    )
    recovered = ~completed & (col("next_completed") < deadline).eqNullSafe(True)
    return backfilled.withColumn("recovered", recovered).drop("next_completed")


def aggregate_weekly_funnel(attempts: DataFrame) -> DataFrame:
    """Count users, attempts and attempt outcomes per week (Monday to Sunday)."""
    outcomes = ("confirmed", "completed", "recovered")
    return attempts.groupBy(week_start(col("opened_at")).alias("week_start")).agg(
        count_distinct("user_id").alias("n_users"),
        count("*").alias("n_started"),
        *[count_if(outcome).alias(f"n_{outcome}") for outcome in outcomes],
    )
