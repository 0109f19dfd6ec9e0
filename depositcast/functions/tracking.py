"""Column expressions that extract custom dimensions and events from nested session records.

These run on every row of the session log, so they avoid higher-order functions, which would
disable whole-stage code generation for the scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    struct,
    zeroifnull,
)

from depositcast import spec


def get_dimension(dimensions: Column, index: int) -> Column:
    """Return the value of the first dimension with the given index, or null if there is none."""
    position = array_position(dimensions["index"], index)
    return get(dimensions, (position - 1).cast("int"))["value"]


def has_duplicate_dimension(dimensions: Column, index: int) -> Column:
    """Check whether more than one dimension has the given index."""
    other_indexes = array_remove(dimensions["index"], index)
    return array_size(dimensions) - array_size(other_indexes) > 1


def get_session_dimension(index: int) -> Column:
    """Return the session-level custom dimension with the given index."""
    return get_dimension(col("custom_dimensions"), index)


def get_session_user_id() -> Column:
    """Return the session's user ID, or null for an anonymous session."""
    return get_session_dimension(spec.USER_ID_DIMENSION)


def count_hits() -> Column:
    """Count the session's hits, treating a null array as empty."""
    return coalesce(array_size("hits.event_info.event_action"), lit(0)).cast("long")


def get_hit_section(hit: Column) -> Column:
    """Return the site section of a hit."""
    return get_dimension(hit["custom_dimensions"], spec.SECTION_DIMENSION)


def event_matches(
    event: Column, category: str, action: str = spec.SUCCESS_ACTION
) -> Column:
    """Check whether an event exactly matches the category and action. Never returns null."""
    return event["event_category"].eqNullSafe(category) & event[
        "event_action"
    ].eqNullSafe(action)


def is_conversion(event: Column) -> Column:
    """Check whether the event is the successful opening of a fixed-term deposit."""
    return event_matches(event, spec.CONVERSION_CATEGORY)


def is_transfer(event: Column) -> Column:
    """Check whether the event is a successful transfer to a third party."""
    return event_matches(event, spec.TRANSFER_CATEGORY)


def count_successful_events(category: str) -> Column:
    """Count the session's successful events in the given category."""
    events = col("hits.event_info")
    other_events = array_remove(events, _build_success_event(category))
    return zeroifnull(array_size(events) - array_size(other_events)).cast("long")


def has_conversion() -> Column:
    """Check whether any hit in the session is a conversion. Never returns null."""
    conversion_event = _build_success_event(spec.CONVERSION_CATEGORY)
    return array_contains("hits.event_info", conversion_event).eqNullSafe(True)


def _build_success_event(category: str) -> Column:
    return struct(
        lit(category).alias("event_category"),
        lit(spec.SUCCESS_ACTION).alias("event_action"),
    )
