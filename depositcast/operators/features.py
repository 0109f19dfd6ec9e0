"""Per-user features from the session log.

Incremental, streaming and multi-date feature jobs share the same partial aggregates, called
*facts*. A fact is either a section that a user visited, or a user profile with the counts of the
sessions that had it. Facts from any two subsets of the log can be merged, and features are derived
from the merged facts:

    sessions -> extract_session_facts -> aggregate_facts -> aggregate_user_totals
             -> select_feature_columns

This takes one scan and two aggregations. Both aggregate map-side before the shuffle and neither
collects a per-user list, so a skewed account with a third of all sessions reaches its task as a
few small rows.

A single window does not need to persist facts, so it computes the same totals with fewer rows.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import batched, starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from depositcast import schemas, spec
from depositcast.days import (
    OUTCOME_WINDOW,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    DAYS_PER_WEEK,
    DayLike,
    LookbackWindow,
    parse_day,
)
from depositcast.functions import profile, tracking
from depositcast.functions.numbers import to_indicator
from depositcast.operators.labels import build_conversion_labels, build_last_week_labels
from depositcast.operators.profiles import PROFILE_FIELDS
from depositcast.operators.sessions import (
    filter_active_sessions,
    filter_date_range,
    assign_date_windows,
    is_in_date_range,
)
from depositcast.sources.small import union_all

FACT_KEYS = ("user_id", "section", "profile")
FACT_COUNT_COLUMNS = ("n_sessions", "n_hits", "transferencias", "pf")
_FEATURE_COUNT_COLUMNS = ("transferencias", "pf")

# Each run date adds aggregate columns; one quarter of weekly dates is small enough for codegen.
DATES_PER_SCAN = 13

# Number of sections that fit in a bitmask stored as a long.
_SECTION_BITS = 64

# Dates in this format sort the same numerically and lexicographically.
_NUMERIC_DATE_PATTERN = r"\A[1-9][0-9]{7}\z"


def extract_session_facts(
    sessions: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return unaggregated facts: one row per active session, plus one per hit with its section."""
    session_cols = {
        "profile": profile.session_profile(),
        "n_sessions": lit(1),
        "n_hits": tracking.count_hits(),
        "transferencias": tracking.count_successful_events(spec.TRANSFER_CATEGORY),
        "pf": tracking.count_successful_events(spec.CONVERSION_CATEGORY),
    }
    exploded = _explode_sessions_and_hits(
        filter_active_sessions(sessions).withColumns(session_cols)
    )
    is_session = col("position") == 0
    return exploded.select(
        *extra_cols,
        "user_id",
        "section",
        *[when(is_session, col(name)).alias(name) for name in session_cols],
    )


def aggregate_facts(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum fact counts so that each section and profile appears once per group and user."""
    return facts.groupBy(*group_cols, *FACT_KEYS).agg(
        *[F.sum(name).alias(name) for name in FACT_COUNT_COLUMNS]
    )


def aggregate_user_totals(
    merged_facts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts, visited sections and the latest profile per group and user."""
    return merged_facts.groupBy(*group_cols, "user_id").agg(
        *_user_total_aggs(lit(True))
    )


def select_feature_columns(totals: DataFrame) -> DataFrame:
    """Derive the feature table from user totals, which must include `query_date`."""
    portfolio = profile.normalize_portfolio(col("profile.portfolio"))
    return (
        totals.withColumn("portfolio", portfolio)
        .withColumns(
            {
                "n_porfolios": profile.count_holdings(col("portfolio")),
                **profile.product_flags(col("portfolio")),
                "inversor": profile.investor_flag(col("profile.inversor")),
                "user_type": profile.encode_segment(col("profile.user_type")),
            }
        )
        .select(schemas.USER_FEATURES.names)
    )


def build_features_from_facts(merged_facts: DataFrame, as_of: DayLike) -> DataFrame:
    """Build the feature table for one run date from the merged facts of its window."""
    query_date = lit(parse_day(as_of).isoformat())
    return select_feature_columns(
        aggregate_user_totals(merged_facts).withColumn("query_date", query_date)
    )


def user_features(
    sessions: DataFrame, as_of: DayLike, window: LookbackWindow = SCORING_WINDOW
) -> DataFrame:
    """Return one feature row per user who was active in the window before `as_of`."""
    last_week = LookbackWindow(
        min(window.to_days + DAYS_PER_WEEK - 1, window.from_days), window.to_days
    )
    common_sections = _get_most_visited_sections(
        filter_date_range(sessions, last_week.before(as_of))
    )
    totals = _aggregate_window_totals(
        filter_date_range(sessions, window.before(as_of)), common_sections
    )
    return select_feature_columns(
        totals.withColumn("query_date", lit(parse_day(as_of).isoformat()))
    )


def labelled_features(sessions: DataFrame, as_of: DayLike) -> DataFrame:
    """Join the training window's features with the following week's labels.

    Only users active in both periods are kept, since an inactive user is not a negative example.
    """
    features = user_features(sessions, as_of, TRAINING_WINDOW)
    labelled = features.join(build_last_week_labels(sessions, as_of), "user_id")
    return labelled.select(schemas.TRAINING_SET.names)


def user_features_by_date(
    sessions: DataFrame,
    dates: Iterable[DayLike],
    window: LookbackWindow = SCORING_WINDOW,
) -> DataFrame:
    """Compute `user_features` for multiple run dates, batching dates to share scans of the log."""
    run_dates = sorted({parse_day(day) for day in dates})
    batch_dfs = [
        _build_features_single_scan(sessions, batch, window)
        for batch in batched(run_dates, DATES_PER_SCAN)
    ]
    return union_all(sessions.sparkSession, batch_dfs, schemas.USER_FEATURES)


def labelled_features_by_date(
    sessions: DataFrame, dates: Sequence[DayLike]
) -> DataFrame:
    """Compute `labelled_features` for multiple run dates."""
    label_windows = {
        parse_day(day).isoformat(): OUTCOME_WINDOW.before(day) for day in dates
    }
    labels = build_conversion_labels(
        assign_date_windows(sessions, label_windows, "query_date"), ["query_date"]
    )
    features = user_features_by_date(sessions, dates, TRAINING_WINDOW)
    return features.join(labels, ["query_date", "user_id"]).select(
        schemas.TRAINING_SET.names
    )


def aggregate_daily_activity(sessions: DataFrame) -> DataFrame:
    """Return one row of counts per day and active user.

    Users rarely revisit a section on the same day, so grouping by section would barely reduce the
    row count. The most visited sections go into a bitmask, and only the rest get separate rows.
    """
    keys = ["session_date", "user_id"]
    section = col("section")
    section_position = _common_section_position(_get_most_visited_sections(sessions))
    count_aggs = [F.sum(name).alias(name) for name in FACT_COUNT_COLUMNS]
    facts = extract_session_facts(sessions, ["session_date"]).withColumn(
        "place", section_position
    )
    merged = facts.groupBy(*keys, when(col("place") == 0, section).alias("other")).agg(
        *count_aggs,
        *_section_bitmask_aggs(),
    )
    return merged.groupBy(*keys).agg(*count_aggs, *_section_total_aggs())


def _aggregate_window_totals(
    sessions: DataFrame, common_sections: list[str]
) -> DataFrame:
    """Compute the per-user totals required by `select_feature_columns`.

    Facts need one row per section and per profile date. Here `common_sections` go into a bitmask
    and each profile keeps only its latest date, so most users reduce to one or two rows. Other
    sections and nonstandard dates get separate rows, so totals are exact for any `common_sections`.
    """
    date_str = col("fecha")
    section = col("section")
    event = col("hit.event_info")
    with_profile = filter_active_sessions(sessions).withColumn(
        "profile", profile.session_profile()
    )
    with_day = with_profile.select("user_id", "hits", "profile.*").withColumn(
        "day", when(date_str.rlike(_NUMERIC_DATE_PATTERN), date_str.cast("int"))
    )
    exploded = _explode_sessions_and_hits(with_day).withColumn(
        "place", _common_section_position(common_sections)
    )

    is_other_section = col("place").eqNullSafe(0)
    merged = exploded.groupBy(
        "user_id",
        when(is_other_section, section).alias("other"),
        when(~is_other_section & col("day").isNull(), date_str).alias("odd_date"),
        *[when(~is_other_section, col(name)).alias(name) for name in PROFILE_FIELDS],
    ).agg(
        F.max(when(~is_other_section, col("day"))).alias("day"),
        count_if(tracking.is_transfer(event)).alias("transferencias"),
        count_if(tracking.is_conversion(event)).alias("pf"),
        *_section_bitmask_aggs(),
    )
    latest_date = coalesce(col("day").cast("string"), "odd_date").alias("fecha")
    return merged.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in ("transferencias", "pf")],
        *_section_total_aggs(),
        F.max(struct(latest_date, *PROFILE_FIELDS)).alias("profile"),
    )


def _explode_sessions_and_hits(sessions: DataFrame) -> DataFrame:
    """Explode each session into a row at `position` 0 plus one row per `hit` with its `section`.

    Hits are looked up by index because prepending an element would copy the whole array.
    """
    exploded = sessions.withColumn(
        "position", explode(sequence(lit(0), array_size("hits")))
    )
    hits = exploded.withColumn("hit", get("hits", col("position") - 1))
    return hits.withColumn("section", tracking.get_hit_section(col("hit")))


def _common_section_position(common_sections: list[str]) -> Column:
    """Return the 1-based position of `section` in `common_sections`, or 0 if it is not found."""
    return array_position(lit(common_sections).cast("array<string>"), col("section"))


def _section_bitmask_aggs() -> list[Column]:
    """Return aggregates for the section bitmask (one bit per `place`) and the investments flag."""
    section_bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("place") - 1).cast("int")
    )
    return [
        bit_or(when(col("place") > 0, section_bit).otherwise(0)).alias("bits"),
        F.max(to_indicator(col("section") == spec.INVESTMENTS_SECTION)).alias(
            "seccion_inversiones"
        ),
    ]


def _section_total_aggs() -> list[Column]:
    """Return aggregates that roll up `_section_bitmask_aggs`, given one row per `other` section."""
    common_count = zeroifnull(bit_count(bit_or("bits")))
    return [
        (common_count + count("other")).alias("distinct_sections"),
        F.max("seccion_inversiones").alias("seccion_inversiones"),
    ]


def _get_last_week_window(window: LookbackWindow) -> LookbackWindow:
    return LookbackWindow(
        min(window.to_days + DAYS_PER_WEEK - 1, window.from_days), window.to_days
    )


def _get_most_visited_sections(sessions: DataFrame) -> list[str]:
    hits = sessions.select(explode("hits.custom_dimensions").alias("entries"))
    section = tracking.get_dimension(col("entries"), spec.SECTION_DIMENSION).alias(
        "section"
    )
    visit_counts = (
        hits.groupBy(section).count().orderBy(col("section").isNull(), desc("count"))
    )
    return [
        row.section
        for row in visit_counts.take(_SECTION_BITS)
        if row.section is not None
    ]


def _user_total_aggs(
    condition: Column, count_cols: Sequence[str] = FACT_COUNT_COLUMNS
) -> list[Column]:
    """Return the aggregates for `aggregate_user_totals`, limited to facts matching `condition`."""
    masked_cols = {
        name: when(condition, col(name)) for name in ("section", "profile", *count_cols)
    }
    return [
        *[F.sum(masked_cols[name]).alias(name) for name in count_cols],
        count(masked_cols["section"]).alias("distinct_sections"),
        F.max(to_indicator(masked_cols["section"] == spec.INVESTMENTS_SECTION)).alias(
            "seccion_inversiones"
        ),
        F.max(masked_cols["profile"]).alias("profile"),
    ]


def _build_features_single_scan(
    sessions: DataFrame, run_dates: Sequence[date], window: LookbackWindow
) -> DataFrame:
    """Build features for several run dates in one scan. A fact can fall in nine weekly windows, so
    it carries a window bitmask instead of being duplicated, and each date aggregates by its bit.
    """
    window_filters = [is_in_date_range(window.before(day)) for day in run_dates]
    window_mask = sum(
        when(in_window, 1 << bit).otherwise(0)
        for bit, in_window in enumerate(window_filters)
    )
    windowed = sessions.filter(reduce(or_, window_filters)).withColumn(
        "windows", window_mask
    )

    # The investments section goes first, so bit 0 of the section bitmask is the investments flag.
    top_sections = _get_most_visited_sections(
        filter_date_range(
            sessions, _get_last_week_window(window).before(max(run_dates))
        )
    )
    common_sections = list(dict.fromkeys([spec.INVESTMENTS_SECTION, *top_sections]))[
        :_SECTION_BITS
    ]

    def aggregate_for_date(bit: int, day: date) -> Column:
        in_window = bit_get("windows", lit(bit)) == 1
        section_mask = bit_or(when(in_window, col("bits"))).alias("bits")
        total_aggs = _user_total_aggs(in_window, _FEATURE_COUNT_COLUMNS)
        return struct(lit(str(day)).alias("query_date"), *total_aggs, section_mask)

    # Repartition before aggregating: totals repeat the profile per date, so facts shuffle far less.
    facts = _aggregate_facts_by_windows(windowed, common_sections).repartition(
        _estimate_user_partitions(windowed), "user_id"
    )
    latest_date = coalesce(col("day").cast("string"), "odd_date").alias("fecha")
    by_user = facts.withColumn("profile", struct(latest_date, *PROFILE_FIELDS)).groupBy(
        "user_id"
    )
    nested_totals = by_user.agg(
        array(*starmap(aggregate_for_date, enumerate(run_dates))).alias("dates")
    )
    # Every fact has a bitmask, so `bits` is null only if the user has no facts in that window.
    totals = nested_totals.select("user_id", inline("dates")).filter(
        col("bits").isNotNull()
    )
    section_cols = {
        "distinct_sections": col("distinct_sections") + bit_count("bits"),
        "seccion_inversiones": to_indicator(bit_get("bits", lit(0)) == 1),
    }
    return select_feature_columns(totals.withColumns(section_cols))


def _estimate_user_partitions(sessions: DataFrame) -> int:
    """Return twice the input partition count, capped at `spark.sql.shuffle.partitions`.

    Spark would size partitions by the facts' bytes, which understate how many rows they expand to.
    """
    max_partitions = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min(2 * sessions.rdd.getNumPartitions(), max_partitions), 1)


def _aggregate_facts_by_windows(
    sessions: DataFrame, common_sections: list[str]
) -> DataFrame:
    """Aggregate facts from sessions that have a `windows` bitmask.

    A user's sessions with the same profile and windows become one fact, with their latest date and
    `common_sections` encoded in `bits`. Any other section becomes one fact across all its windows.

    These facts are shuffled twice, so they use a flat schema, store the date as an integer and
    include only the counts used as features.
    """
    date_str = col("fecha")
    day = when(date_str.rlike(_NUMERIC_DATE_PATTERN), date_str.cast("int"))
    with_profile = sessions.withColumn("shown", profile.session_profile()).select(
        "*", "shown.*"
    )
    with_day = with_profile.withColumn("day", day)
    facts = extract_session_facts(
        with_day, ["windows", "day", "fecha", *PROFILE_FIELDS]
    )

    is_other_section = col("place").eqNullSafe(0)
    merged = (
        facts.withColumn("place", _common_section_position(common_sections))
        .groupBy(
            "user_id",
            when(is_other_section, col("section")).alias("section"),
            when(~is_other_section & col("day").isNull(), date_str).alias("odd_date"),
            *[
                when(~is_other_section, col(name)).alias(name)
                for name in PROFILE_FIELDS
            ],
            when(~is_other_section, col("windows")).alias("counted_in"),
        )
        .agg(
            bit_or("windows").alias("windows"),
            F.max(when(~is_other_section, col("day"))).alias("day"),
            *[F.sum(name).alias(name) for name in _FEATURE_COUNT_COLUMNS],
            *_section_bitmask_aggs(),
        )
    )
    return merged.drop("counted_in", "seccion_inversiones")
