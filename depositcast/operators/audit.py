"""Daily data quality metrics for the session log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, when

from depositcast import spec
from depositcast.functions import tracking
from depositcast.functions.digests import hash_row
from depositcast.functions.numbers import to_indicator
from depositcast.runtime import materialize


def audit_days(sessions: DataFrame) -> DataFrame:
    """For each day in the log's date range, count the rows that feature jobs drop, double-count or
    assign to another day. Days with no shard are filled with zeros.

    Duplicates are detected by hashing the whole row, which avoids shuffling the hits.
    """
    anonymous_flag = to_indicator(tracking.get_session_user_id().isNull())
    checks = {
        "n_anonymous": anonymous_flag,
        "n_without_hits": to_indicator(tracking.count_hits() == 0),
        "n_late": to_indicator(col("started_at").cast("date") < col("session_date")),
        "n_anonymous_conversions": when(
            anonymous_flag == 1,
            tracking.count_successful_events(spec.CONVERSION_CATEGORY),
        ),
    }
    distinct_rows = sessions.groupBy("session_date", hash_row(sessions.columns)).agg(
        count("*").alias("n_rows"),
        *[F.sum(check).alias(name) for name, check in checks.items()],
    )
    daily_counts = materialize(
        distinct_rows.groupBy("session_date").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - 1).alias("n_copies"),
            *[F.sum(name).alias(name) for name in checks],
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min("session_date"), F.max("session_date")).alias("span")
    )
    calendar = date_range.select(explode("span").alias("session_date"))
    return calendar.join(daily_counts, "session_date", "left").fillna(0)
