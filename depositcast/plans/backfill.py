"""Backfill point-in-time correct training rows and scores for past dates.

Dates that share a scan of the session log are written together, so an interrupted run loses at
most one scan.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from depositcast.days import DayLike
from depositcast.operators.features import (
    DATES_PER_SCAN,
    labelled_features_by_date,
    user_features_by_date,
)
from depositcast.operators.forest_scoring import with_proba
from depositcast.operators.registry import resolve_models_for_dates
from depositcast.plans.preprocessor import load_preprocessor
from depositcast.runtime import materialize
from depositcast.schemas import DOUBLE, PREDICTIONS, STRING, TRAINING_SET, build_struct
from depositcast.sources.small import create_literal_df, collect_run_keys
from depositcast.sources.store import Store

SCORE_HISTORY_SCHEMA = build_struct(
    predicted_week=STRING, user_id=STRING, proba=DOUBLE, model=STRING
)


def backfill_training_rows(
    sessions: DataFrame, store: Store, dates: Sequence[DayLike]
) -> DataFrame:
    """Overwrite the training rows for each date and return the full table."""
    table = store.table("training_sets", TRAINING_SET, ["query_date"])
    for date_batch in batched(dates, DATES_PER_SCAN):
        table.replace(
            labelled_features_by_date(sessions, date_batch),
            "backfill",
            shards=date_batch,
        )
    return table.read()


def backfill_scores(
    sessions: DataFrame,
    store: Store,
    weeks: Sequence[DayLike],
    weeks_per_write: int = DATES_PER_SCAN,
) -> DataFrame:
    """Score each week missing from the history with the model current at the time, and return the
    full history. Weeks with no model, or whose model has no stored trees, are skipped.
    """
    history = store.table("score_history", SCORE_HISTORY_SCHEMA, ["predicted_week"])
    model_by_week = resolve_models_for_dates(store.registry.read(), weeks)
    available_models = set(
        collect_run_keys(store.trees(model_by_week.values()), "model")
    )
    scored_weeks = history.shards()
    pending_weeks = [
        week
        for week, model in model_by_week.items()
        if model in available_models and str(week) not in scored_weeks
    ]
    for week_batch in batched(pending_weeks, weeks_per_write):
        scores = score_past_weeks(
            sessions, store, {week: [model_by_week[week]] for week in week_batch}
        )
        history.replace(scores, "backfill")
    return history.read()


def score_past_weeks(
    sessions: DataFrame, store: Store, models_by_week: Mapping[date, Sequence[str]]
) -> DataFrame:
    """Score each week's users with each of that week's models, fitting the scaling per week."""
    preprocessor = load_preprocessor(store)
    matrix = preprocessor.fit_transform_by_date(
        materialize(user_features_by_date(sessions, models_by_week))
    )
    week_model_pairs = [
        (week.isoformat(), model)
        for week, models in models_by_week.items()
        for model in models
    ]
    model_lookup = create_literal_df(
        store.spark, week_model_pairs, build_struct(query_date=STRING, model=STRING)
    )
    scoring_input = matrix.join(broadcast(model_lookup), "query_date")
    scored = with_proba(
        scoring_input,
        store.trees(model for _, model in week_model_pairs),
        preprocessor.input_names,
    )
    return scored.withColumnRenamed("query_date", "predicted_week").select(
        PREDICTIONS.names
    )
