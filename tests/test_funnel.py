from datetime import date, datetime

import pytest

from depositcast.operators.funnel import build_deposit_attempts, aggregate_weekly_funnel
from tests.builders import DEPOSIT, TRANSFER, hit, session, make_sessions_df
from tests.comparing import sorted_rows

WEEK_MS = 168 * 3_600_000


def make_funnel_session(user_id, *steps, day="2024-04-01", category=DEPOSIT):
    hits = [
        hit(category, action=action) | {"offset_ms": offset_ms}
        for action, offset_ms in steps
    ]
    return session(day, user_id, hits)


def make_complete_funnel(offset_ms):
    return [("Start", offset_ms), ("Confirm", offset_ms), ("Success", offset_ms)]


@pytest.mark.usefixtures("spread_out")
def test_attempts_end_at_next_start_or_after_one_week(spark):
    rows = [
        *[make_funnel_session("at once", *make_complete_funnel(None))] * 2,
        make_funnel_session(
            "out of order", ("Start", 0), ("Success", 1), ("Confirm", 2)
        ),
        make_funnel_session(
            "too slow", ("Start", 0), ("Confirm", WEEK_MS - 1), ("Success", WEEK_MS)
        ),
        make_funnel_session("two visits", ("Start", 0)),
        make_funnel_session(
            "two visits", ("Confirm", 0), ("Success", 5), day="2024-04-03"
        ),
        make_funnel_session(
            "retries", ("Start", 0), *make_complete_funnel(WEEK_MS - 1)
        ),
        make_funnel_session(
            "retries late", ("Start", 0), *make_complete_funnel(WEEK_MS)
        ),
        make_funnel_session("no start", ("start", 0), ("Confirm", 1), ("Success", 2)),
        make_funnel_session("beyond time", ("Start", 2**62)),
        make_funnel_session("transfers", *make_complete_funnel(0), category=TRANSFER),
        make_funnel_session(None, *make_complete_funnel(0)),
    ]
    session_start = datetime(2024, 4, 1, 12)
    assert sorted_rows(build_deposit_attempts(make_sessions_df(spark, rows))) == [
        ("at once", session_start, True, True, False),
        ("out of order", session_start, True, False, False),
        ("retries", session_start, False, False, True),
        ("retries", datetime(2024, 4, 8, 11, 59, 59, 999_000), True, True, False),
        ("retries late", session_start, False, False, False),
        ("retries late", datetime(2024, 4, 8, 12), True, True, False),
        ("too slow", session_start, True, False, False),
        ("two visits", session_start, True, True, False),
    ]


@pytest.mark.usefixtures("spread_out")
def test_single_user_attempts_span_partition_boundaries(spark):
    actions = ["Start", "Start", "Confirm", "Start", "Confirm", "Success"] * 101
    rows = [
        make_funnel_session("kiosk", (action, offset_ms))
        for offset_ms, action in enumerate(actions)
    ]
    funnel_df = aggregate_weekly_funnel(
        build_deposit_attempts(make_sessions_df(spark, rows))
    )
    assert sorted_rows(funnel_df) == [(date(2024, 4, 1), 1, 303, 202, 101, 202)]
