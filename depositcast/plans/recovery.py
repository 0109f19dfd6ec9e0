"""Attribute anonymous sessions to their most likely user and persist the result."""

from pyspark.sql import DataFrame

from depositcast.operators.attribution import (
    summarize_anonymous_conversions,
    with_attributed_user,
)
from depositcast.schemas import BOOLEAN, LONG, SESSIONS, STRING, build_struct
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable


def get_attributed_sessions_table(store: Store) -> VersionedTable:
    """Return the table of full sessions with their original or recovered user ID.
    It is separate from the session log that the jobs read."""
    schema = build_struct(
        SESSIONS, user_id=STRING, is_recovered=BOOLEAN, n_known_users=LONG
    )
    return store.table("attributed_sessions", schema)


def recover_anonymous_sessions(sessions: DataFrame, store: Store) -> DataFrame:
    """Overwrite the attributed sessions table and return a report on its anonymous sessions."""
    attributed_table = get_attributed_sessions_table(store)
    attributed_table.replace(with_attributed_user(sessions), "recover")
    return summarize_anonymous_conversions(attributed_table.read())
