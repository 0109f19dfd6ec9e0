"""Monthly training: fit a random forest on the session log, then save, evaluate and register it."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from depositcast.days import DayLike, parse_day, resolve_run_date
from depositcast.functions.scores import is_argmax_positive
from depositcast.operators.features import labelled_features
from depositcast.operators.forest_scoring import cross_join_models, with_proba
from depositcast.operators.learners import (
    ForestSettings,
    prepare_balanced_training_data,
    fit_forest,
    forest_to_trees_df,
)
from depositcast.operators.metrics import compute_classification_metrics
from depositcast.operators.preprocessing import Preprocessor, clean_labelled_rows
from depositcast.operators.registry import format_model_name, with_rounded_metrics
from depositcast.operators.sampling import (
    Split,
    compute_majority_size,
    compute_sample_sizes,
)
from depositcast.plans.preprocessor import load_preprocessor
from depositcast.runtime import map_concurrently, materialize
from depositcast.schemas import CONFUSION, LONG, REGISTRY, STRING, build_struct
from depositcast.sources.small import collect_run_keys, union_all
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable, new_staged_tag

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = build_struct(
    REGISTRY, CONFUSION, n_users=LONG, n_test=LONG, n_per_class=LONG, n_positive=LONG
)
MODEL_REPORT_SCHEMA = build_struct(REGISTRY, location=STRING)


def train_model(
    sessions: DataFrame,
    store: Store,
    as_of: DayLike | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train, save and register the model for `as_of` (default: today) and return its summary row.

    20% of users are held out for evaluation, and only the training split is rebalanced. The
    registry row is written last and publishes all model artifacts, so an interrupted run changes
    nothing, including any existing model for that date, and is safe to retry. If either class has
    fewer than two training users, nothing is saved and the result is empty.
    """
    return train_models(sessions, store, [resolve_run_date("train", as_of)], settings)


def train_models(
    sessions: DataFrame,
    store: Store,
    dates: Iterable[DayLike],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Like `train_model` for several dates: fit concurrently, then register in date order."""
    days = sorted({parse_day(day) for day in dates})
    preprocessor = load_preprocessor(store)
    tags = {day: new_staged_tag(f"train-{day}") for day in days}

    def build_for_day(day: date) -> DataFrame | None:
        return _build_model(sessions, store, day, preprocessor, settings, tags[day])

    results = map_concurrently(store.spark, build_for_day, days)
    summaries = {
        day: summary for day, summary in zip(days, results) if summary is not None
    }
    for day, summary in summaries.items():
        store.registry.append(summary, tags[day])
    return union_all(store.spark, summaries.values(), SUMMARY_SCHEMA)


def train_missing_models(
    sessions: DataFrame,
    store: Store,
    dates: Iterable[DayLike],
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Train a model for each date that is not yet in the registry."""
    registered_dates = set(collect_run_keys(store.registry.read(), "training_date"))
    missing_dates = [
        day for day in dates if parse_day(day).isoformat() not in registered_dates
    ]
    if missing_dates:
        train_models(sessions, store, missing_dates, settings)


def load_training_summaries(store: Store) -> DataFrame:
    """Load the summary rows of the registered models that were trained in this store."""
    model_names = collect_run_keys(store.registry.read(), "file_name_in_bucket")
    return union_all(
        store.spark,
        [_get_summary_table(store, name).read() for name in model_names],
        SUMMARY_SCHEMA,
    )


def get_model_report_table(store: Store, model_name: str) -> VersionedTable:
    """Return the table with a model's storage location and its metrics rounded to four decimals."""
    return store.model_table(model_name, "report", MODEL_REPORT_SCHEMA)


def write_training_report(store: Store) -> DataFrame:
    """Write and return a report of the full registry, with metrics rounded to four decimals."""
    report = with_rounded_metrics(store.registry.read())
    return store.table("training_report", REGISTRY).replace(report)


def _build_model(
    sessions: DataFrame,
    store: Store,
    day: date,
    preprocessor: Preprocessor,
    settings: ForestSettings,
    tag: str,
) -> DataFrame | None:
    """Train and stage a model with its scaling, summary and report, and return the summary."""
    model_name = format_model_name(day)
    input_names = preprocessor.input_names
    users = materialize(clean_labelled_rows(labelled_features(sessions, day)))
    fitted_preprocessor = preprocessor.fit(users)
    split = Split.of(fitted_preprocessor.transform(users), seed=settings.seed)
    if not split.can_fit():
        log.warning(
            "no model for %s: too few train users by label, %s", day, split.train_counts
        )
        return None

    balanced = prepare_balanced_training_data(
        split.train, split.train_counts, settings, input_names
    )
    forest = fit_forest(balanced, settings, input_names)
    trees = store.forest(model_name).replace(
        forest_to_trees_df(store.spark, forest, model_name, input_names), tag
    )
    store.training_scaling(model_name).replace(
        fitted_preprocessor.to_table(store.spark), tag
    )

    test_predictions = with_proba(
        cross_join_models(split.test, [model_name]), trees, input_names
    )
    metrics = compute_classification_metrics(
        test_predictions, ["model"], is_argmax_positive()
    )
    n_test = sum(col(name) for name in CONFUSION.names)
    sample_sizes = compute_sample_sizes(split.train_counts, settings.max_train_users)
    summary_columns = {
        "training_date": lit(day.isoformat()),
        "file_name_in_bucket": col("model"),
        "n_users": n_test + sum(split.train_counts.values()),
        "n_test": n_test,
        "n_per_class": lit(compute_majority_size(sample_sizes)).cast(LONG),
        "n_positive": col("tp") + col("fn") + split.train_counts[1],
    }
    summary = _get_summary_table(store, model_name).replace(
        metrics.withColumns(summary_columns), tag
    )
    location = store.forest(model_name).folder_of(tag)
    report = with_rounded_metrics(summary).withColumn("location", lit(location))
    get_model_report_table(store, model_name).replace(report, tag)
    log.info("stored %s in %s", model_name, location)
    return summary


def _get_summary_table(store: Store, model_name: str) -> VersionedTable:
    return store.model_table(model_name, "summary", SUMMARY_SCHEMA)
