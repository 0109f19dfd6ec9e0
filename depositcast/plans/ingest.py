"""Ingest raw session exports into the store's session log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    when,
)

from depositcast.days import DayLike
from depositcast.functions.tracking import (
    count_hits,
    get_hit_section,
    is_conversion,
    get_session_user_id,
)
from depositcast.operators.sessions import with_reject_reason
from depositcast.schemas import SESSIONS, require_schema
from depositcast.sources.export_shards import SHARD_PREFIX, read_export_shards
from depositcast.sources.session_log import ACCEPTED, SessionLog, repartition_by_day
from depositcast.sources.store import Store


def load_export(export: DataFrame, store: Store, days_are_mixed: bool = False) -> None:
    """Overwrite the log's daily partitions present in the export, leaving other days unchanged.

    Sessions with a duplicated dimension that the pipeline uses are ambiguous and are quarantined.
    Exports are normally split by day and are written without a shuffle. If every file spans many
    days, set `days_are_mixed` to repartition first and avoid writing one file per task and day.
    """
    require_schema(export.schema, SESSIONS, "the session export")
    validated = with_reject_reason(export)
    SessionLog(store).replace_days(
        repartition_by_day(validated) if days_are_mixed else validated
    )


def import_shards(
    folder: str,
    store: Store,
    first: DayLike = date.min,
    last: DayLike = date.max,
    prefix: str = SHARD_PREFIX,
) -> None:
    """Import the export's daily shards from `first` to `last`, overwriting those days in the log.

    All rows are written unchanged under their shard's date, without a shuffle.
    """
    sessions = read_export_shards(store.spark, folder, first, last, prefix)
    SessionLog(store).replace_days(
        sessions.withColumn("reject_reason", lit(None).cast("string"))
    )


def summarise_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count rows, hits, conversions and distinct dates, users and sections per day, for
    reconciliation with the source system.

    The log is scanned once. Each session is exploded into a date row, a user row and a row per hit.
    Grouping these deduplicates each value per day without shuffling a row per user and section.
    """
    position, hit = col("position"), col("hit")
    is_date = position == -2
    is_user = position == -1
    is_hit = position >= 0
    exploded = sessions.withColumn(
        "position", explode(sequence(lit(-2), count_hits() - 1))
    )
    exploded = exploded.withColumn("hit", get("hits", position.cast("int")))
    counts_by_value = exploded.groupBy(
        "session_date",
        when(is_date, col("visit_date")).alias("visit_date"),
        when(is_user, get_session_user_id()).alias("user_id"),
        get_hit_section(hit).alias("section"),
    ).agg(
        count_if(is_user).alias("n_rows"),
        count_if(is_hit).alias("n_hits"),
        count_if(is_conversion(hit["event_info"])).alias("pf"),
    )
    return counts_by_value.groupBy("session_date").agg(
        F.sum("n_rows").alias("n_rows"),
        count("visit_date").alias("n_visit_dates"),
        count("user_id").alias("n_users"),
        F.sum("n_hits").alias("n_hits"),
        count("section").alias("n_sections"),
        F.sum("pf").alias("pf"),
    )


def count_stored_rows_by_day(store: Store) -> DataFrame:
    """Count accepted sessions, rejected sessions and accepted hits per day in the stored log."""
    is_accepted = col("status") == ACCEPTED
    return (
        SessionLog(store)
        .table.read()
        .groupBy("session_date")
        .agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(~is_accepted).alias("n_rejected"),
            F.sum(when(is_accepted, count_hits()).otherwise(0)).alias("n_hits"),
        )
    )
