"""Session log queries: hits, profiles, labels, data quality and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from depositcast.operators.audit import audit_days
from depositcast.operators.conversion_rates import compute_weekly_rates_by_segment
from depositcast.operators.features import aggregate_daily_activity
from depositcast.operators.funnel import build_deposit_attempts, aggregate_weekly_funnel
from depositcast.operators.identity import find_linked_user_groups
from depositcast.operators.labels import (
    build_calendar_week_labels,
    find_late_arrival_label_changes,
)
from depositcast.operators.profiles import (
    get_latest_profiles,
    get_distinct_daily_profiles,
    build_profile_history,
)
from depositcast.operators.sessions import explode_hits
from depositcast.operators.sketches import (
    find_heavy_hitters,
    estimate_rolling_user_counts,
)
from depositcast.operators.vocabulary import find_near_matches
from depositcast.sources.inputs import InputTables


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sessions into one row per hit, with its user, section and event flags."""
    return explode_hits(InputTables(spark, data_dir).sessions())


def daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct profiles per user and day."""
    return get_distinct_daily_profiles(InputTables(spark, data_dir).sessions())


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest segment, investor status and portfolio."""
    return get_latest_profiles(InputTables(spark, data_dir).sessions())


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's SCD Type 2 profile history for point-in-time lookups."""
    return build_profile_history(InputTables(spark, data_dir).sessions())


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, hits, transactions and sections per user and day."""
    return aggregate_daily_activity(InputTables(spark, data_dir).sessions())


def weekly_conversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conversion label for each active user and calendar week."""
    return build_calendar_week_labels(InputTables(spark, data_dir).sessions())


def weekly_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly conversion rate per segment and overall."""
    return compute_weekly_rates_by_segment(InputTables(spark, data_dir).sessions())


def deposit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly deposit attempts started, confirmed, completed or recovered within 7 days."""
    return aggregate_weekly_funnel(
        build_deposit_attempts(InputTables(spark, data_dir).session_export())
    )


def late_session_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly labels changed by late-arriving sessions landing in another week's shard."""
    return find_late_arrival_label_changes(InputTables(spark, data_dir).sessions())


def session_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates, and anonymous, empty and late-arriving sessions per calendar day."""
    return audit_days(InputTables(spark, data_dir).session_export())


def tracking_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled events, sections, segments and products that features and labels miss."""
    return find_near_matches(InputTables(spark, data_dir).sessions())


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs transitively linked by shared browsers, such as households or ID variants."""
    return find_linked_user_groups(InputTables(spark, data_dir).sessions())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of scored, labelled and converted users for every possible run date."""
    return estimate_rolling_user_counts(InputTables(spark, data_dir).sessions())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter user IDs with at least 0.1% of all hits, such as kiosks or placeholders."""
    return find_heavy_hitters(InputTables(spark, data_dir).sessions())
