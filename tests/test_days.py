from datetime import date, datetime

import pytest

from depositcast.days import (
    OUTCOME_WINDOW,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    DayRange,
    parse_day,
    resolve_run_date,
    get_week_range,
    get_weekly_dates,
)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2024-02-30",
        "2024-4-8",
        "20240415",
        " 2024-04-01",
        "2024-04-01\n",
        "0000-01-01",
        7,
    ],
)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="is not a date"):
        parse_day(text)


def test_parse_day_truncates_datetime_to_date():
    assert (
        parse_day(datetime(2024, 5, 6, 23, 59))
        == parse_day("2024-05-06")
        == date(2024, 5, 6)
    )


def test_run_date_defaults_to_today_for_training_and_yesterday_for_weekly_jobs():
    today = date(2024, 3, 1)
    assert resolve_run_date("train", None, today) == today
    assert (
        resolve_run_date("score", None, today)
        == resolve_run_date("evaluate", None, today)
        == date(2024, 2, 29)
    )
    assert resolve_run_date("score", "2023-01-02", today) == date(2023, 1, 2)


def test_window_bounds_are_inclusive():
    assert TRAINING_WINDOW.before("2024-03-15") == DayRange(
        date(2024, 1, 7), date(2024, 3, 7)
    )
    windows = (TRAINING_WINDOW, SCORING_WINDOW, OUTCOME_WINDOW)
    assert [len(window.before("2024-03-15").days()) for window in windows] == [
        61,
        60,
        7,
    ]


def test_weekly_dates_and_week_range():
    assert get_weekly_dates("2024-05-06", "2024-05-19") == [
        date(2024, 5, 6),
        date(2024, 5, 13),
    ]
    assert get_week_range("9999-12-30").days() == [date(9999, 12, 30), date.max]
    with pytest.raises(ValueError, match="ends before it starts"):
        get_weekly_dates("2024-05-06", "2024-05-05")
