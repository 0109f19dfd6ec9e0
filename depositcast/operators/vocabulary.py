"""Detect spelling variants of tracked values that the features fail to match."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    broadcast,
    col,
    lower,
    posexplode,
    regexp_replace,
    split,
    when,
)

from depositcast import spec
from depositcast.functions.profile import (
    count_holdings,
    normalize_portfolio,
    session_profile,
)
from depositcast.operators.sessions import explode_hits
from depositcast.schemas import STRING, build_struct
from depositcast.sources.small import create_literal_df

# The values that features and labels match on, keyed by field name.
EXPECTED_VALUES = {
    "event_category": (spec.CONVERSION_CATEGORY, spec.TRANSFER_CATEGORY),
    "event_action": (spec.SUCCESS_ACTION,),
    "section": (spec.INVESTMENTS_SECTION,),
    "user_type": tuple(spec.SEGMENT_CODES),
    "inversor": (spec.INVESTOR,),
    "portfolio": (*spec.PRODUCTS, spec.NO_HOLDINGS_TEXT),
}

# Unicode combining marks, whitespace, and control and format characters.
_IGNORED_CHARS_PATTERN = r"[\p{M}\p{Z}\p{Cc}\p{Cf}]"


def find_near_matches(sessions: DataFrame) -> DataFrame:
    """Find and count values that differ from an expected value only in case, whitespace or accents.
    Features and labels use exact matching, so they miss these conversions and holdings.

    Products are matched against the individual tokens of a portfolio. A misspelt "no holdings" is
    reported as the full portfolio string, since it attributes holdings to a user who has none.
    """
    hit_fields = explode_hits(sessions).select(
        "event_category", "event_action", "section"
    )
    profiles = sessions.select(session_profile().alias("profile")).select("profile.*")
    value_counts = _count_values(hit_fields).union(
        _count_values(profiles.drop("fecha"))
    )

    value = col("value")
    is_portfolio = col("field") == "portfolio"
    tokens = when(is_portfolio, split(value, " ")).otherwise(array())
    candidates = posexplode(array_prepend(tokens, value)).alias("word", "value")
    is_full_value = col("word") == 0
    has_holdings = count_holdings(normalize_portfolio(value)) > 0
    is_mismatch = (
        when(~is_portfolio, value != col("expected"))
        .when(col("expected") == spec.NO_HOLDINGS_TEXT, is_full_value & has_holdings)
        .otherwise(~is_full_value & ~value.contains(col("expected")))
    )
    expected_rows = [
        (field, text) for field, values in EXPECTED_VALUES.items() for text in values
    ]
    expected_df = create_literal_df(
        sessions.sparkSession,
        expected_rows,
        build_struct(field=STRING, expected=STRING),
    )
    return (
        value_counts.select("field", "count", candidates)
        .withColumn("loose", _normalise_text("value"))
        .join(
            broadcast(expected_df.withColumn("loose", _normalise_text("expected"))),
            ["field", "loose"],
        )
        .filter(is_mismatch)
        .groupBy("field", "value", "expected")
        .agg(F.sum("count").alias("n_occurrences"))
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count non-null values per column, so the costly comparison runs once per distinct value."""
    unpivoted = df.unpivot([], df.columns, "field", "value").dropna()
    return unpivoted.groupBy("field", "value").count()


def _normalise_text(col_name: str) -> Column:
    @arrow_udf("string")
    def to_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return regexp_replace(lower(to_nfd(col_name)), _IGNORED_CHARS_PATTERN, "")
