"""Weekly scoring: predict each active user's probability of converting in the coming week."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from depositcast.days import DayLike, parse_day, resolve_run_date
from depositcast.operators.features import user_features
from depositcast.operators.forest_scoring import (
    cross_join_models,
    compute_top_contributions,
    with_proba,
)
from depositcast.operators.learners import ForestSettings
from depositcast.operators.predictions import upsert_scores
from depositcast.operators.preprocessing import FittedPreprocessor
from depositcast.operators.registry import resolve_model_for_date
from depositcast.plans.preprocessor import load_preprocessor
from depositcast.plans.training import train_missing_models
from depositcast.runtime import materialize
from depositcast.schemas import PREDICTIONS
from depositcast.sources.small import create_empty_df
from depositcast.sources.store import Store

log = logging.getLogger(__name__)


class MissingScalingError(LookupError):
    """Raised when a model's training-time scaling parameters are missing from the store."""


@dataclass(frozen=True)
class CurrentModel:
    """The registered model resolved for a week. If it is unusable, `problem` gives the reason."""

    week: str
    name: str | None
    trees: DataFrame
    problem: str | None

    def assign(self, matrix: DataFrame) -> DataFrame:
        """Add the `model` column to each user, or return no rows if the model is unusable."""
        return cross_join_models(matrix, [] if self.problem else [self.name])

    def score(self, features: DataFrame, preprocessor: FittedPreprocessor) -> DataFrame:
        """Score the given users and return rows in the predictions schema."""
        users = self.assign(preprocessor.transform(features))
        scored = with_proba(users, self.trees, preprocessor.definition.input_names)
        return scored.withColumn("predicted_week", lit(self.week)).select(
            PREDICTIONS.names
        )


def resolve_current_model(store: Store, as_of: DayLike) -> CurrentModel:
    """Resolve the latest model trained before `as_of`, warning if it is missing or has no trees."""
    week = parse_day(as_of).isoformat()
    name = resolve_model_for_date(store.registry.read(), week)
    trees = store.trees([] if name is None else [name])
    problem = None
    if name is None:
        problem = f"the registry holds no model trained before {week}"
    elif trees.isEmpty():
        problem = f"{name}, the model for {week}, has no trees in the store"
    if problem:
        log.warning("nobody is scored: %s", problem)
    return CurrentModel(week, name, trees, problem)


def compute_scores(
    sessions: DataFrame, store: Store, model: CurrentModel, refit_scaling: bool = True
) -> DataFrame:
    """Score all users who were active in the 60 days before the model's week.

    Scaling is fitted on these users if `refit_scaling` is set, otherwise reused from training.
    """
    if model.problem:
        return create_empty_df(store.spark, PREDICTIONS)
    features = user_features(sessions, model.week)
    if not refit_scaling:
        return model.score(features, training_scaling(store, model.name))
    features = materialize(features)
    return model.score(features, load_preprocessor(store).fit(features))


def score_users(
    sessions: DataFrame,
    store: Store,
    as_of: DayLike | None = None,
    refit_scaling: bool = True,
) -> CurrentModel:
    """Score the week starting on `as_of` (default: yesterday) and upsert the scores into the
    predictions table. Return the model, with `problem` set if scoring was skipped."""
    model = resolve_current_model(store, resolve_run_date("score", as_of))
    if model.problem is None:
        scores = compute_scores(sessions, store, model, refit_scaling)
        merged = upsert_scores(store.predictions.read_for_merge(), scores)
        store.predictions.replace(merged, f"score-{model.week}")
    return model


def train_then_score(
    sessions: DataFrame,
    store: Store,
    training_date: DayLike,
    as_of: DayLike,
    settings: ForestSettings = ForestSettings(),
    refit_scaling: bool = True,
) -> CurrentModel:
    """Bootstrap a new store: train a model unless it is already registered, then score users."""
    week = parse_day(as_of)
    train_missing_models(sessions, store, [training_date], settings)
    return score_users(sessions, store, week, refit_scaling)


def explain_scores(
    sessions: DataFrame, store: Store, as_of: DayLike, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` inputs that most increase each user's score from `score_users`."""
    model = resolve_current_model(store, as_of)
    preprocessor = load_preprocessor(store)
    matrix = preprocessor.fit_transform(materialize(user_features(sessions, as_of)))
    return compute_top_contributions(
        model.assign(matrix), model.trees, top_n, preprocessor.input_names
    )


def training_scaling(store: Store, model_name: str) -> FittedPreprocessor:
    """Load the preprocessor that was fitted when the model was trained."""
    scaling_table = store.training_scaling(model_name)
    if not scaling_table.commits():
        raise MissingScalingError(
            f"{model_name} was not trained into this store, so its scaling is unknown"
        )
    return FittedPreprocessor.from_table(scaling_table.read())
