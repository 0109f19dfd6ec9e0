"""Export the target audience for a campaign."""

from pyspark.sql import DataFrame

from depositcast.days import DayLike, parse_day
from depositcast.operators.predictions import select_top_users
from depositcast.schemas import DOUBLE, LONG, STRING, build_struct
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable

AUDIENCE_SCHEMA = build_struct(
    user_id=STRING, audience_rank=LONG, proba=DOUBLE, model=STRING
)


def get_audience_table(store: Store, week: DayLike) -> VersionedTable:
    """Return the audience table for the given week."""
    return store.table(f"audiences/{parse_day(week)}", AUDIENCE_SCHEMA)


def export_audience(store: Store, week: DayLike, share: float = 0.1) -> DataFrame:
    """Write the week's top-scoring users in rank order, overwriting any previous export."""
    audience = select_top_users(store.predictions.read(), week, share)
    return get_audience_table(store, week).replace(
        audience.orderBy("audience_rank"), "export"
    )
