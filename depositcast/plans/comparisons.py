"""Compare stored models, scaling strategies and retraining schedules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from depositcast.days import DayLike, parse_day, get_week_range
from depositcast.functions.scores import is_argmax_positive, meets_threshold
from depositcast.operators.features import labelled_features, user_features
from depositcast.operators.forest_scoring import (
    cross_join_models,
    estimate_scoring_partitions,
    with_proba,
)
from depositcast.operators.labels import (
    build_conversion_labels,
    build_predicted_week_labels,
)
from depositcast.operators.learners import ForestSettings
from depositcast.operators.metrics import (
    compute_classification_metrics,
    compute_metrics_from_counts,
    count_labels_by_score,
)
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.registry import (
    resolve_model_for_date,
    format_model_name,
    is_trained_before,
)
from depositcast.operators.sessions import filter_date_range
from depositcast.plans.backfill import score_past_weeks
from depositcast.plans.preprocessor import load_preprocessor
from depositcast.plans.scoring import resolve_current_model
from depositcast.plans.training import train_missing_models
from depositcast.runtime import materialize
from depositcast.schemas import CONFUSION, METRICS
from depositcast.sources.small import collect_run_keys
from depositcast.sources.store import Store


def evaluate_forests(matrix: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute hold-out metrics for every forest in `trees` on one labelled feature matrix.

    Rows with identical features and labels are deduplicated, scored once and weighted by count.
    """
    deduplicated = matrix.groupBy(*MODEL_INPUTS, "label").count()
    deduplicated = deduplicated.repartition(
        estimate_scoring_partitions(matrix), *MODEL_INPUTS
    )
    scored = with_proba(
        cross_join_models(deduplicated, collect_run_keys(trees, "model")), trees
    )
    counts = count_labels_by_score(scored, ["model"], weight=col("count"))
    return compute_metrics_from_counts(counts, ["model"], is_argmax_positive())


def compare_with_champion(
    sessions: DataFrame, store: Store, as_of: DayLike
) -> DataFrame:
    """Evaluate every stored model trained before `as_of` on the week starting on that date.

    The champion is the model that the scoring job would select. `n_disagree` counts the users whose
    predicted class differs from the champion's, and is null if the champion has no stored trees.
    """
    registry = store.registry.read()
    preprocessor = load_preprocessor(store)
    trees = store.trees(
        collect_run_keys(
            registry.filter(is_trained_before(as_of)), "file_name_in_bucket"
        )
    )
    matrix = preprocessor.fit_transform(materialize(user_features(sessions, as_of)))
    labelled = matrix.join(
        build_conversion_labels(filter_date_range(sessions, get_week_range(as_of))),
        "user_id",
    )
    scoring_input = cross_join_models(labelled, collect_run_keys(trees, "model"))
    scored = with_proba(scoring_input, trees, preprocessor.input_names)
    labelled_scores = materialize(scored.select("model", "user_id", "proba", "label"))

    is_champion = col("model").eqNullSafe(resolve_model_for_date(registry, as_of))
    user_window = Window.partitionBy("user_id")
    champion_prediction = F.max(when(is_champion, meets_threshold())).over(user_window)
    disagreement_counts = (
        labelled_scores.withColumn(
            "differs", (meets_threshold() != champion_prediction).cast("long")
        )
        .groupBy("model")
        .agg(F.sum("differs").alias("n_disagree"))
    )
    metrics = compute_classification_metrics(
        labelled_scores, ["model"], meets_threshold()
    )
    return metrics.join(disagreement_counts, "model").select(
        "model",
        is_champion.alias("is_champion"),
        *METRICS.names,
        *CONFUSION.names,
        "n_disagree",
    )


def compare_scalings(
    sessions: DataFrame, store: Store, as_of: DayLike, training_date: DayLike
) -> DataFrame:
    """Score each user with the scaling refitted on the scoring data and with the scaling fitted on
    the training data of `training_date`. `flipped` is true if the predicted classes differ.
    """
    model = resolve_current_model(store, as_of)
    preprocessor = load_preprocessor(store)
    features = materialize(user_features(sessions, as_of))
    frozen_scaling = preprocessor.fit(labelled_features(sessions, training_date))
    if not frozen_scaling.saw_rows:
        features = features.filter("false")

    refit_scores, frozen_scores = (
        model.score(features, scaling).select("user_id", col("proba").alias(col_name))
        for col_name, scaling in (
            ("refit_proba", preprocessor.fit(features)),
            ("frozen_proba", frozen_scaling),
        )
    )
    is_flipped = meets_threshold(proba="refit_proba") != meets_threshold(
        proba="frozen_proba"
    )
    return refit_scores.join(frozen_scores, "user_id").withColumn("flipped", is_flipped)


def backtest_retraining(
    sessions: DataFrame,
    store: Store,
    training_dates: Sequence[DayLike],
    weeks: Sequence[DayLike],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a model for each date and evaluate it on every later week. Returns one row per week
    and model, so comparing the rows for a week shows the benefit of retraining."""
    train_missing_models(sessions, store, training_dates, settings)
    models_by_week = {
        week: [
            format_model_name(day) for day in training_dates if parse_day(day) < week
        ]
        for week in map(parse_day, weeks)
    }
    scores = score_past_weeks(sessions, store, models_by_week)
    labelled_scores = scores.join(
        build_predicted_week_labels(sessions, weeks), ["predicted_week", "user_id"]
    )
    metrics = compute_classification_metrics(
        labelled_scores, ["predicted_week", "model"], meets_threshold()
    )

    date_exprs = [
        when(col("model") == format_model_name(day), str(day)) for day in training_dates
    ]
    return metrics.select(
        "predicted_week",
        coalesce(*date_exprs).alias("training_date"),
        sum(col(name) for name in CONFUSION.names).alias("n_users"),
        (col("tp") + col("fn")).alias("n_positive"),
        *METRICS.names,
        *CONFUSION.names,
    )
