"""Column expressions for date parsing, week truncation and window bounds."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_sub, trunc, when

from depositcast.days import ISO_DAY_PATTERN, LookbackWindow

SHARD_DATE_FORMAT = "yyyyMMdd"


def parse_strict_date(date_str: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is malformed or not a valid date."""
    return when(date_str.rlike(rf"\A{ISO_DAY_PATTERN}\z"), date_str.try_cast("date"))


def week_start(timestamp: Column) -> Column:
    """Truncate a date or site-local timestamp to the Monday of its week."""
    return trunc(timestamp.cast("date"), "week")


def shard_bounds(as_of: Column, window: LookbackWindow) -> tuple[Column, Column]:
    """Return the yyyyMMdd suffixes of the first and last daily shards in a window."""
    return (
        date_format(date_sub(as_of, window.from_days), SHARD_DATE_FORMAT),
        date_format(date_sub(as_of, window.to_days), SHARD_DATE_FORMAT),
    )
