"""Run dates and the lookback windows that each job reads."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

DayLike = date | str

DAYS_PER_WEEK = 7

# Strict yyyy-MM-dd format, excluding the invalid year 0000.
ISO_DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Days subtracted from today to get each job's default as-of date.
DEFAULT_LAG_DAYS = {"train": 0, "score": 1, "evaluate": 1}


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range."""

    first: date
    last: date

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


@dataclass(frozen=True)
class LookbackWindow:
    """A window from `from_days` to `to_days` before an as-of date, inclusive."""

    from_days: int
    to_days: int

    def before(self, as_of: DayLike) -> DayRange:
        as_of_date = parse_day(as_of)
        return DayRange(
            as_of_date - timedelta(self.from_days), as_of_date - timedelta(self.to_days)
        )


SCORING_WINDOW = LookbackWindow(60, 1)
TRAINING_WINDOW = LookbackWindow(68, 8)
OUTCOME_WINDOW = LookbackWindow(7, 1)


def parse_day(value: DayLike) -> date:
    """Convert a date or strict yyyy-MM-dd string to a date; raise ValueError for anything else."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(ISO_DAY_PATTERN, value):
        raise ValueError(f"{value!r} is not a date written yyyy-MM-dd")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date: {error}") from None


def resolve_run_date(
    job: str, as_of: DayLike | None, today: date | None = None
) -> date:
    """Return the job's as-of date, defaulting to today for training and to yesterday
    for scoring and evaluation."""
    if as_of is not None:
        return parse_day(as_of)
    return (today or date.today()) - timedelta(DEFAULT_LAG_DAYS[job])


def get_week_range(start: DayLike) -> DayRange:
    """Return the seven-day range beginning on `start`, capped at `date.max`."""
    start_date = parse_day(start)
    return DayRange(
        start_date,
        start_date + min(timedelta(DAYS_PER_WEEK - 1), date.max - start_date),
    )


def get_weekly_dates(start: DayLike, end: DayLike) -> list[date]:
    """Return every seventh date from `start` through `end`."""
    date_range = DayRange(parse_day(start), parse_day(end))
    if date_range.first > date_range.last:
        raise ValueError(f"the range {start}..{end} ends before it starts")
    return date_range.days()[::DAYS_PER_WEEK]
