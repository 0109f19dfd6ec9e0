"""User profile attributes extracted from a session: segment, investor status and holdings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from depositcast import spec
from depositcast.functions.numbers import to_indicator
from depositcast.functions.tracking import get_session_dimension


def session_profile() -> Column:
    """Return the session's user profile as a struct with fields in sort-key order.

    The maximum struct is the current profile: the latest date wins and the other fields break
    ties. `max` supports partial aggregation, which avoids the skew of a window function shuffling
    all of a high-volume user's sessions to one task.
    """
    segment = get_session_dimension(spec.SEGMENT_DIMENSION)
    investor = get_session_dimension(spec.INVESTOR_DIMENSION)
    return struct(
        col("visit_date").alias("fecha"),
        coalesce(segment, lit(spec.MISSING_SEGMENT)).alias("user_type"),
        coalesce(investor, lit(spec.NOT_INVESTOR)).alias("inversor"),
        get_session_dimension(spec.PORTFOLIO_DIMENSION).alias("portfolio"),
    )


def normalize_portfolio(portfolio: Column) -> Column:
    """Replace the "no holdings" phrase with a single token and strip one leading space."""
    replaced = replace(
        portfolio, lit(spec.NO_HOLDINGS_TEXT), lit(spec.NO_HOLDINGS_TOKEN)
    )
    return regexp_replace(replaced, "^ ", "")


def count_holdings(portfolio: Column) -> Column:
    """Count the tokens in a normalized portfolio, including empty and duplicate tokens."""
    token_count = array_size(split(portfolio, " "))
    return (
        when(portfolio != spec.NO_HOLDINGS_TOKEN, token_count).otherwise(0).cast("long")
    )


def product_flags(portfolio: Column) -> dict[str, Column]:
    """Map each product feature name to a 0/1 flag for a substring match in the portfolio."""
    return {
        name: to_indicator(portfolio.contains(text))
        for name, text in spec.PRODUCT_FEATURES.items()
    }


def investor_flag(investor: Column) -> Column:
    """Return 1 for an investor and 0 otherwise."""
    return to_indicator(investor == spec.INVESTOR)


def encode_segment(segment: Column) -> Column:
    """Encode a customer segment as an integer; unknown segments share a default code."""
    cases = [when(segment == name, code) for name, code in spec.SEGMENT_CODES.items()]
    return coalesce(*cases, lit(spec.OTHER_SEGMENT_CODE)).cast("long")
