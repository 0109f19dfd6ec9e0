"""Model and hyperparameter experiments on a labelled feature matrix. None modify the registry.

Except for the logistic baseline, each experiment holds out the same 20% of users as the training
job, and never rebalances the evaluation data.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from depositcast.functions.numbers import to_indicator
from depositcast.functions.scores import is_argmax_positive
from depositcast.operators.forest_scoring import cross_join_models, with_proba
from depositcast.operators.learners import (
    BoostingSettings,
    Forest,
    ForestSettings,
    prepare_balanced_training_data,
    fit_boosted_trees,
    fit_forest,
    fit_logistic_regression,
    prepare_training_data,
    forest_to_trees_df,
    logistic_proba,
    sample_training_users,
    with_fitted_proba,
    with_forest_proba,
)
from depositcast.operators.metrics import compute_classification_metrics
from depositcast.operators.rebalancing import rebalance, undersample
from depositcast.operators.sampling import Split, count_labels, with_fold
from depositcast.runtime import map_concurrently, materialize
from depositcast.schemas import (
    BOOLEAN,
    CONFUSION,
    DOUBLE,
    INT,
    LONG,
    METRICS,
    STRING,
    build_struct,
)
from depositcast.sources.small import create_empty_df, create_literal_df
from depositcast.sources.store import Store

HOLDOUT_MODEL = "holdout-forest"
TUNED_MODEL = "tuned-forest"
LOGISTIC_MODEL = "logistic-baseline"

WEIGHTS_SCHEMA = build_struct(input_name=STRING, weight=DOUBLE)
SETTINGS_SCHEMA = build_struct(setting=STRING, value=LONG)
CHALLENGER_METRICS_SCHEMA = build_struct(build_struct(model=STRING), METRICS)

_USER_SPLIT_SCHEMA = build_struct(user_id=STRING, label=LONG, subset=STRING)
_FIT_SIZES_SCHEMA = build_struct(
    strategy=STRING, n_fit_negative=LONG, n_fit_positive=LONG
)
_TUNING_SCHEMA = build_struct(
    max_depth=INT,
    min_leaf_rows=INT,
    n_train=LONG,
    cv_auc=DOUBLE,
    is_best=BOOLEAN,
    test_auc=DOUBLE,
)

# Well above the floating-point error from summing a hundred doubles in a different order.
_RELOAD_TOLERANCE = 1e-9


def fit_and_predict_forest(
    matrix: DataFrame, store: Store, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and save a forest, then predict each user's probability and class from the saved trees.

    Raises RuntimeError if the saved trees and the fitted model disagree on any held-out user.
    """
    output_schema = build_struct(_USER_SPLIT_SCHEMA, proba=DOUBLE, prediction=LONG)
    split = Split.of(matrix, seed=settings.seed)
    if not split.can_fit():
        return create_empty_df(store.spark, output_schema)

    forest = fit_forest(
        prepare_balanced_training_data(split.train, split.train_counts, settings),
        settings,
    )
    trees = _save_forest(store, forest, HOLDOUT_MODEL)
    scored = materialize(
        with_proba(cross_join_models(split.rows, [HOLDOUT_MODEL]), trees)
    )

    test_scores = with_forest_proba(
        scored.filter(col("subset") == "test"), forest, "fitted"
    )
    max_abs_diff = test_scores.agg(F.max(F.abs(col("fitted") - col("proba")))).first()[
        0
    ]
    if max_abs_diff > _RELOAD_TOLERANCE:
        raise RuntimeError(
            f"the stored forest differs from the fitted one by {max_abs_diff}"
        )
    return scored.withColumn("prediction", to_indicator(is_argmax_positive())).select(
        output_schema.names
    )


def compare_forest_with_boosting(
    matrix: DataFrame,
    store: Store,
    settings: ForestSettings = ForestSettings(),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit a forest and boosted trees on the same rows and return both probabilities for each user.

    Hold-out metrics for both models are written to the `challenger_metrics` table.
    """
    output_schema = build_struct(
        _USER_SPLIT_SCHEMA, forest_proba=DOUBLE, boosted_proba=DOUBLE
    )
    split = Split.of(matrix, seed=settings.seed)
    if not split.can_fit():
        return create_empty_df(store.spark, output_schema)

    train_data = prepare_balanced_training_data(
        split.train, split.train_counts, settings
    )
    fit_fns = (
        lambda: _save_forest(store, fit_forest(train_data, settings), HOLDOUT_MODEL),
        lambda: fit_boosted_trees(train_data, boosting),
    )
    trees, boosted_model = map_concurrently(
        store.spark, lambda fit_fn: fit_fn(), fit_fns
    )
    forest_scores = with_proba(cross_join_models(split.rows, [HOLDOUT_MODEL]), trees)
    combined_scores = with_fitted_proba(forest_scores, boosted_model, "boosted_proba")
    scored = materialize(
        combined_scores.withColumnRenamed("proba", "forest_proba").select(
            output_schema.names
        )
    )

    proba_cols = [
        col("forest_proba").alias("forest"),
        col("boosted_proba").alias("boosted"),
    ]
    test_scores = scored.filter(col("subset") == "test").unpivot(
        "label", proba_cols, "model", "proba"
    )
    metrics = compute_classification_metrics(
        test_scores, ["model"], is_argmax_positive()
    )
    store.table("challenger_metrics", CHALLENGER_METRICS_SCHEMA).replace(metrics)
    return scored


def compare_rebalancing_steps(
    matrix: DataFrame, store: Store, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare the hold-out metrics of forests fitted with no rebalancing, with undersampling, and
    with undersampling plus SMOTE."""
    split = Split.of(matrix, seed=settings.seed)
    if not split.can_fit():
        return create_empty_df(
            store.spark, build_struct(_FIT_SIZES_SCHEMA, METRICS, CONFUSION)
        )

    train_users, label_counts = sample_training_users(
        split.train, split.train_counts, settings
    )
    strategies = {
        "none": lambda: train_users,
        "undersample": lambda: undersample(train_users, seed=settings.seed),
        "undersample_smote": lambda: rebalance(
            train_users, seed=settings.seed, counts=label_counts
        ),
    }

    def fit_strategy(strategy: str) -> tuple[str, int, int]:
        train_data = prepare_training_data(strategies[strategy](), tasks=settings.tasks)
        _save_forest(store, fit_forest(train_data, settings), strategy)
        return strategy, *count_labels(train_data).values()

    train_sizes = create_literal_df(
        store.spark,
        map_concurrently(store.spark, fit_strategy, strategies),
        _FIT_SIZES_SCHEMA,
    )
    test_scores = with_proba(
        cross_join_models(split.test, strategies), store.trees(strategies)
    )
    metrics = compute_classification_metrics(
        test_scores, ["model"], is_argmax_positive()
    )
    return train_sizes.join(metrics.withColumnRenamed("model", "strategy"), "strategy")


def tune_forest_hyperparameters(
    matrix: DataFrame,
    store: Store,
    depths: Sequence[int] = (5, 10, 30),
    leaf_sizes: Sequence[int] = (1, 20),
    folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid-search depth and leaf size with cross-validation, then refit, save and test the best.

    Every combination is fitted on every fold. Ties are broken in favour of the simpler forest.
    """
    split = Split.of(matrix, seed=settings.seed)
    if not split.can_fit(rows_per_label=2 * folds):
        return create_empty_df(store.spark, _TUNING_SCHEMA)

    train_with_folds = with_fold(split.train, folds, settings.seed)
    # Trials already run concurrently, so fit each forest as a single part.
    param_grid = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size, parts=1)
        for depth, leaf_size in product(sorted(depths, reverse=True), leaf_sizes)
    ]
    cv_auc = _cross_validate(train_with_folds, folds, param_grid)
    best_params = max(
        cv_auc, key=lambda params: (cv_auc[params], -params[0], params[1])
    )

    best_settings = replace(
        settings, max_depth=best_params[0], min_leaf_rows=best_params[1]
    )
    forest = fit_forest(
        prepare_balanced_training_data(split.train, split.train_counts, settings),
        best_settings,
    )
    trees = _save_forest(store, forest, TUNED_MODEL)
    settings_df = create_literal_df(
        store.spark, asdict(best_settings).items(), SETTINGS_SCHEMA
    ).coalesce(1)
    store.model_table(TUNED_MODEL, "settings", SETTINGS_SCHEMA).replace(settings_df)
    test_scores = with_proba(cross_join_models(split.test, [TUNED_MODEL]), trees)
    test_auc = (
        compute_classification_metrics(test_scores, ["model"], is_argmax_positive())
        .first()
        .roc_acu
    )

    n_train = sum(split.train_counts.values())
    rows = [
        (
            *params,
            n_train,
            auc,
            params == best_params,
            test_auc if params == best_params else None,
        )
        for params, auc in sorted(cv_auc.items())
    ]
    return create_literal_df(store.spark, rows, _TUNING_SCHEMA)


def fit_and_predict_logistic(matrix: DataFrame, store: Store) -> DataFrame:
    """Fit a regularised logistic regression on all rows, save its weights by feature name, and
    return each user's probability. The result is empty unless both classes are present.
    """
    if not all(count_labels(matrix).values()):
        return create_empty_df(
            store.spark, build_struct(user_id=STRING, label=LONG, proba=DOUBLE)
        )
    weights = fit_logistic_regression(matrix)
    weights_df = create_literal_df(
        store.spark, weights.items(), WEIGHTS_SCHEMA
    ).coalesce(1)
    store.model_table(LOGISTIC_MODEL, "weights", WEIGHTS_SCHEMA).replace(weights_df)
    return matrix.select("user_id", "label", logistic_proba(weights).alias("proba"))


def _cross_validate(
    train_with_folds: DataFrame, folds: int, param_grid: Sequence[ForestSettings]
) -> dict[tuple[int, int], float]:
    """Return the mean AUC across folds, keyed by (depth, leaf size)."""
    spark = train_with_folds.sparkSession
    trial_keys = ["max_depth", "min_leaf_rows", "fold"]

    def prepare_train_data(validation_fold: int) -> DataFrame:
        train_df = train_with_folds.filter(col("fold") != validation_fold)
        return prepare_balanced_training_data(
            train_df, count_labels(train_df), param_grid[0]
        )

    train_data_by_fold = map_concurrently(spark, prepare_train_data, range(folds))

    def run_trial(trial: tuple[ForestSettings, int]) -> DataFrame:
        settings, fold = trial
        forest = fit_forest(train_data_by_fold[fold], settings)
        fold_scores = with_forest_proba(
            train_with_folds.filter(col("fold") == fold), forest, "proba"
        ).withColumns(
            {
                "max_depth": lit(settings.max_depth),
                "min_leaf_rows": lit(settings.min_leaf_rows),
            }
        )
        return materialize(fold_scores.select(*trial_keys, "proba", "label"))

    trial_scores = map_concurrently(spark, run_trial, product(param_grid, range(folds)))
    validation_scores = reduce(DataFrame.union, trial_scores)
    aucs_by_params = defaultdict(list)
    for row in compute_classification_metrics(
        validation_scores, trial_keys, is_argmax_positive()
    ).collect():
        aucs_by_params[row.max_depth, row.min_leaf_rows].append(row.roc_acu)
    return {params: fmean(fold_aucs) for params, fold_aucs in aucs_by_params.items()}


def _save_forest(store: Store, forest: Forest, model_name: str) -> DataFrame:
    """Save a fitted forest and return its trees as read back from the store."""
    return store.forest(model_name).replace(
        forest_to_trees_df(store.spark, forest, model_name)
    )
