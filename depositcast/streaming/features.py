"""Incremental updates to the features and scores of the next scoring run as sessions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from depositcast.days import SCORING_WINDOW, DayLike, parse_day
from depositcast.operators.features import (
    build_features_from_facts,
    extract_session_facts,
)
from depositcast.operators.preprocessing import FittedPreprocessor
from depositcast.operators.sessions import filter_date_range
from depositcast.plans.scoring import CurrentModel
from depositcast.schemas import PREDICTIONS, USER_FEATURES
from depositcast.sources.store import Store
from depositcast.sources.versioned import KeyedTable
from depositcast.streaming.deliveries import deduplicate_stream, build_idempotent_writer


def stream_feature_updates(sessions_df: DataFrame, as_of: DayLike) -> DataFrame:
    """Return an update-mode stream of `as_of` features for the users in each micro-batch.

    The state holds one small entry per user and one per (user, section) pair, limited to the 60-day
    window. Counts are aggregated directly into the user's entry; sections are deduplicated first.
    """
    facts_df = extract_session_facts(
        filter_date_range(sessions_df, SCORING_WINDOW.before(as_of))
    )
    new_sections_df = deduplicate_stream(facts_df.select("user_id", "section").dropna())
    counts_df = facts_df.dropna(subset="profile")
    return build_features_from_facts(
        counts_df.unionByName(new_sections_df, allowMissingColumns=True), as_of
    )


def live_features_table(store: Store, as_of: DayLike) -> KeyedTable:
    """Return the table written by `upsert_live_features`."""
    return store.keyed_table(
        f"live_features/{parse_day(as_of)}", USER_FEATURES, "user_id"
    )


def upsert_live_features(
    sessions_df: DataFrame, store: Store, as_of: DayLike
) -> DataStreamWriter:
    """Upsert the features of updated users after each micro-batch."""
    table = live_features_table(store, as_of)
    stream_name = f"features-{parse_day(as_of)}"
    writer = build_idempotent_writer(
        stream_feature_updates(sessions_df, as_of),
        store,
        stream_name,
        table,
        table.upsert,
    )
    return writer.outputMode("update")


def live_scores_table(store: Store, as_of: DayLike) -> KeyedTable:
    """Return the table written by `upsert_live_scores`."""
    return store.keyed_table(f"live_scores/{parse_day(as_of)}", PREDICTIONS, "user_id")


def upsert_live_scores(
    sessions_df: DataFrame,
    store: Store,
    model: CurrentModel,
    preprocessor: FittedPreprocessor,
) -> DataStreamWriter:
    """Rescore updated users and upsert their scores after each micro-batch.

    The preprocessor is fitted in advance, so one user's session never changes another user's score.
    """
    if model.problem or not preprocessor.saw_rows:
        raise ValueError(model.problem or "the scaling was fitted to an empty table")
    table = live_scores_table(store, model.week)

    def rescore(features_df: DataFrame, tag: str) -> None:
        table.upsert(model.score(features_df, preprocessor), tag)

    updates_df = stream_feature_updates(sessions_df, model.week)
    return build_idempotent_writer(
        updates_df, store, f"scores-{model.week}", table, rescore
    ).outputMode("update")
