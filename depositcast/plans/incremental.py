"""Update the scoring features incrementally, without rescanning older days of the session log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depositcast.days import OUTCOME_WINDOW, SCORING_WINDOW, DayLike, parse_day
from depositcast.operators.features import (
    build_features_from_facts,
    aggregate_facts,
    extract_session_facts,
)
from depositcast.schemas import DATE, FACTS, USER_FEATURES, build_struct
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable


def weekly_features(store: Store) -> VersionedTable:
    """Return the table written by `update_features_incrementally`, partitioned by `query_date`."""
    return store.table("weekly_features", USER_FEATURES, ["query_date"])


def update_features_incrementally(
    sessions: DataFrame, store: Store, as_of: DayLike, refresh: Iterable[DayLike] = ()
) -> DataFrame:
    """Write and return the features for `as_of`.

    Facts are stored in daily partitions. Each run reads the seven days before `as_of` plus any day
    in the scoring window with no stored facts, so a late-arriving shard is picked up by the next
    run. Pass older days that were reloaded in `refresh`. Partitions are overwritten, so nothing is
    double-counted. If the log has no rows for a day, its partition is cleared only if that day is
    in `refresh`.
    """
    run_date = parse_day(as_of)
    window_days = SCORING_WINDOW.before(run_date).days()
    daily_facts = store.table(
        "daily_facts", build_struct(FACTS, session_date=DATE), ["session_date"]
    )

    stored_days = set(map(parse_day, daily_facts.shards()))
    refresh_days = set(map(parse_day, refresh))
    days_to_read = {
        *OUTCOME_WINDOW.before(run_date).days(),
        *refresh_days,
        *(set(window_days) - stored_days),
    }
    new_sessions = sessions.filter(col("session_date").isin(sorted(days_to_read)))
    new_facts = aggregate_facts(
        extract_session_facts(new_sessions, ["session_date"]), ["session_date"]
    )
    daily_facts.replace(
        new_facts.hint("rebalance", "session_date"),
        run_date.isoformat(),
        refresh_days & stored_days,
    )

    window_facts = aggregate_facts(daily_facts.read(shards=window_days))
    return weekly_features(store).replace(
        build_features_from_facts(window_facts, run_date),
        run_date.isoformat(),
        [run_date],
    )
