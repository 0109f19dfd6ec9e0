"""Tests for training and experiments: sample sizes, stored artefacts and holdout accuracy."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, spark_partition_id

from depositcast import schemas
from depositcast.operators.features import labelled_features, user_features
from depositcast.operators.forest_scoring import cross_join_models, with_proba
from depositcast.operators.labels import build_predicted_week_labels
from depositcast.operators.learners import (
    BoostingSettings,
    ForestSettings,
    fit_forest,
    prepare_training_data,
    forest_to_trees_df,
    sample_training_users,
    with_forest_proba,
)
from depositcast.operators.preprocessing import (
    MODEL_INPUTS,
    STANDARD_PREPROCESSOR,
    Preprocessor,
)
from depositcast.operators.rebalancing import rebalance
from depositcast.operators.sampling import (
    Split,
    count_labels,
    compute_majority_size,
    compute_train_sizes,
    with_fold,
)
from depositcast.plans import experiments
from depositcast.plans.comparisons import backtest_retraining
from depositcast.plans.preprocessor import publish_preprocessor
from depositcast.plans.scoring import score_users, train_then_score
from depositcast.plans.training import get_model_report_table, train_model
from depositcast.queries import jobs, modelling, quality, streams
from depositcast.runtime import map_concurrently
from depositcast.sources.inputs import InputTables
from depositcast.sources.store import Store
from tests.builders import (
    DEPOSIT,
    hit,
    make_matrix_df,
    make_random_inputs,
    session,
    make_sessions_df,
)
from tests.comparing import assert_tables_equal, pairwise_auc, sorted_rows
from tests.stopping import stopped_at

SMALL_FOREST = ForestSettings(trees=12, max_depth=6)
MODEL = "prefix-2024-05-01.pkl"


@pytest.fixture(scope="module")
def log(spark, typical_tables):
    return InputTables(spark, typical_tables).sessions()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic users who convert if and only if they converted before and are in segment 2."""
    inputs = make_random_inputs(2000, seed=11)
    pf, second_segment = (
        inputs[:, MODEL_INPUTS.index(name)] for name in ("pf", "user_type_2")
    )
    return make_matrix_df(spark, inputs, (pf >= 1) & (second_segment == 1))


def test_training_saves_evaluates_and_registers_model(
    spark, tmp_path, typical_tables, log
):
    initial_registry_df = InputTables(spark, typical_tables).registry()
    summary_df = train_model(
        log, Store(spark, str(tmp_path), registry=initial_registry_df), "2024-05-01"
    )
    run = summary_df.first()
    store = Store(spark, str(tmp_path))

    users_df = labelled_features(log, "2024-05-01")
    counts = count_labels(users_df)
    assert (run.n_users, run.n_positive) == (counts[0] + counts[1], counts[1])
    assert run.tn + run.fp + run.fn + run.tp == run.n_test == math.ceil(run.n_users / 5)
    assert run.tp + run.fn == counts[1] - compute_train_sizes(counts)[1]
    assert run.n_per_class == compute_majority_size(compute_train_sizes(counts))

    registry_df = store.registry.read()
    assert registry_df.count() == initial_registry_df.count() + 1
    assert_tables_equal(
        registry_df.exceptAll(initial_registry_df),
        summary_df.select(schemas.REGISTRY.names),
    )
    report = get_model_report_table(store, MODEL).read().first()
    assert report.roc_acu == round(run.roc_acu, 4)
    assert (
        spark.read.parquet(report.location).count()
        == store.trees([MODEL]).count()
        == 100
    )

    model = score_users(log, store, "2024-05-06", refit_scaling=False)
    expected_df = model.score(
        user_features(log, "2024-05-06"), STANDARD_PREPROCESSOR.fit(users_df)
    )
    assert_tables_equal(store.predictions.read(), expected_df)


def test_restart_registers_once_and_reuses_stored_model(log, store):
    publish_preprocessor(store, Preprocessor.define(scaled=["pf", "n_porfolios"]))

    def run():
        return train_then_score(log, store, "2024-05-01", "2024-05-06", SMALL_FOREST)

    with stopped_at("trees"):
        run()
    assert store.registry.read().isEmpty()
    with stopped_at("predictions"):
        run()
    assert run().name == MODEL
    assert len(store.forest(MODEL).commits()) == store.registry.read().count() == 1
    assert store.predictions.read().count() == user_features(log, "2024-05-06").count()
    assert ("n_porfolios",) in sorted_rows(
        store.trees([MODEL]).select(explode("nodes.feature"))
    )


def test_forest_trained_on_executors_scores_with_training_scaling(
    log, store, monkeypatch
):
    monkeypatch.setattr("depositcast.operators.learners.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.delattr("depositcast.operators.learners.RandomForestClassifier")
    preprocessor = Preprocessor.define(scaled=["pf", "n_porfolios"])
    publish_preprocessor(store, preprocessor)
    dates = ("2024-05-01", "2024-05-06")
    model = train_then_score(log, store, *dates, SMALL_FOREST, refit_scaling=False)
    scaling = preprocessor.fit(labelled_features(log, dates[0]))
    assert_tables_equal(
        store.predictions.read(), model.score(user_features(log, dates[1]), scaling)
    )
    assert ("n_porfolios",) in sorted_rows(model.trees.select(explode("nodes.feature")))


def test_training_writes_nothing_with_too_few_positives(spark, store):
    rows = [session("2024-04-01", f"u{n}", [hit()]) for n in range(20)]
    rows += [
        session("2024-04-30", f"u{n}", [hit(None if n else DEPOSIT)]) for n in range(20)
    ]
    assert train_model(make_sessions_df(spark, rows), store, "2024-05-01").isEmpty()
    assert not Path(store.root).exists()


@pytest.mark.parametrize(
    "job", [jobs.train_then_score_job, jobs.score_with_training_scaling_job]
)
def test_new_model_auc_is_comparable_to_past_deposits_baseline(
    spark, large_tables, job
):
    sessions_df = InputTables(spark, large_tables).sessions()
    predictions_df = job(spark, large_tables).where(col("model") == MODEL)
    users_pdf = (
        predictions_df.join(
            build_predicted_week_labels(sessions_df, ["2024-05-06"]),
            ["user_id", "predicted_week"],
        )
        .join(user_features(sessions_df, "2024-05-06"), "user_id")
        .toPandas()
    )
    assert len(users_pdf) > 1000
    assert (
        pairwise_auc(users_pdf.proba, users_pdf.label)
        > pairwise_auc(users_pdf.pf, users_pdf.label) - 0.15
    )


def test_backtest_pairs_each_week_with_every_earlier_model(log, store):
    weeks = ["2024-04-29", "2024-05-06"]
    dates = ["2024-01-02", "2024-04-01", "2024-04-29"]
    result_df = backtest_retraining(log, store, dates, weeks, SMALL_FOREST)

    def count_users_and_positives(week: str) -> tuple[int, int]:
        users_df = build_predicted_week_labels(log, [week]).join(
            user_features(log, week), "user_id"
        )
        return tuple(users_df.agg(count("*"), F.sum("label")).first())

    assert sorted_rows(
        result_df, "predicted_week", "training_date", "n_users", "n_positive"
    ) == [
        (weeks[0], dates[1], *count_users_and_positives(weeks[0])),
        (weeks[1], dates[1], *count_users_and_positives(weeks[1])),
        (weeks[1], dates[2], *count_users_and_positives(weeks[1])),
    ]


def test_stored_trees_match_fitted_forest_regardless_of_row_order(spark, planted):
    forest = fit_forest(prepare_training_data(planted), SMALL_FOREST)
    trees_df = forest_to_trees_df(spark, forest, "m")
    scored_df = with_forest_proba(
        with_proba(cross_join_models(planted, ["m"]), trees_df), forest, "fitted"
    )
    assert sorted_rows(trees_df, "tree_id") == [
        (tree_id,) for tree_id in range(SMALL_FOREST.trees)
    ]
    assert scored_df.where("abs(proba - fitted) < 1e-12").count() == planted.count()
    refitted_forest = fit_forest(
        prepare_training_data(planted.repartition(7)), SMALL_FOREST
    )
    assert_tables_equal(forest_to_trees_df(spark, refitted_forest, "m"), trees_df)


def test_identical_feature_rows_are_partitioned_evenly_without_loss(spark):
    inputs = make_random_inputs(9000, seed=1)
    inputs[:6001] = inputs[0]
    train_df = prepare_training_data(make_matrix_df(spark, inputs, [0] * 9000))
    partition_sizes = [
        size for _, size in sorted_rows(train_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9000
    assert len(partition_sizes) > 1
    assert max(partition_sizes) < 1.2 * 9000 / len(partition_sizes)


def test_single_row_leaves_are_kept_on_large_datasets(spark, tmp_path):
    inputs = make_random_inputs(45_000, seed=2)
    train_df = prepare_training_data(
        make_matrix_df(spark, inputs, np.arange(len(inputs)) % 500 == 0)
    )
    (forest,) = fit_forest(train_df, ForestSettings(trees=2, max_depth=14, parts=1))
    forest.save(str(tmp_path / "forest"))
    nodes_df = spark.read.parquet(str(tmp_path / "forest" / "data"))
    assert nodes_df.agg(F.min("nodeData.rawCount")).first()[0] == 1


def test_max_train_users_draws_deterministic_stratified_sample(planted):
    counts = count_labels(planted)
    settings = ForestSettings(max_train_users=500)
    sample_df, sample_counts = sample_training_users(planted, counts, settings)
    assert (
        count_labels(sample_df)
        == sample_counts
        == {label: n // 4 for label, n in counts.items()}
    )
    assert sorted_rows(
        sample_training_users(planted.repartition(7), counts, settings)[0]
    ) == sorted_rows(sample_df)
    assert sample_training_users(planted, counts, ForestSettings()) == (planted, counts)


def test_training_users_are_not_sampled_by_default(planted):
    large_counts = {0: 9_000_000, 1: 1_000_000}
    assert sample_training_users(planted, large_counts, ForestSettings()) == (
        planted,
        large_counts,
    )


def test_interrupted_retraining_leaves_registered_model_intact(log, store):
    def get_artefact_commits() -> list:
        tables = (
            store.forest(MODEL),
            store.training_scaling(MODEL),
            get_model_report_table(store, MODEL),
        )
        return [table.commits() for table in tables]

    train_model(
        log,
        store,
        "2024-05-01",
        ForestSettings(trees=2, max_depth=2, max_train_users=200),
    )
    commits_before = get_artefact_commits()
    with stopped_at("model_registry"):
        train_model(log, store, "2024-05-01", ForestSettings(trees=3, max_depth=2))
    assert (
        all(commits_before)
        and get_artefact_commits() == commits_before
        and store.trees([MODEL]).count() == 2
    )


def test_shallow_forest_cv_auc_matches_independent_fits(planted, store):
    result_df = experiments.tune_forest_hyperparameters(
        planted, store, (2, 5), (20,), 3, SMALL_FOREST
    )
    shallow_settings = replace(SMALL_FOREST, max_depth=2, min_leaf_rows=20, parts=1)
    folds_df = with_fold(Split.of(planted).train, 3)

    def compute_fold_auc(fold: int) -> float:
        forest = fit_forest(
            prepare_training_data(rebalance(folds_df.where(col("fold") != fold))),
            shallow_settings,
        )
        validation_pdf = with_forest_proba(
            folds_df.where(col("fold") == fold), forest, "proba"
        ).toPandas()
        return pairwise_auc(validation_pdf.proba, validation_pdf.label)

    mean_auc = np.mean(map_concurrently(store.spark, compute_fold_auc, range(3)))
    assert result_df.where("max_depth = 2").first().cv_auc == pytest.approx(
        mean_auc, abs=1e-9
    )


def test_forest_learns_synthetic_rule(planted, store):
    users_pdf = experiments.fit_and_predict_forest(planted, store).toPandas()
    holdout_pdf = users_pdf[users_pdf.subset == "test"]
    assert (len(users_pdf), len(holdout_pdf)) == (2000, 400)
    assert pairwise_auc(holdout_pdf.proba, holdout_pdf.label) > 0.95
    assert (users_pdf.prediction == (users_pdf.proba > 0.5)).all()


def test_forest_fits_minimum_number_of_users(spark, store):
    """With four training rows, some bootstrap samples are empty or contain only one class."""
    six_users_df = make_matrix_df(spark, make_random_inputs(6, seed=1), [0, 1] * 3)
    users_pdf = experiments.fit_and_predict_forest(six_users_df, store).toPandas()
    assert len(users_pdf) == 6
    assert users_pdf.proba.between(0, 1).all()
    assert experiments.fit_and_predict_forest(
        six_users_df.where("user_id > 'u00001'"), store
    ).isEmpty()


def test_constant_features_yield_constant_scores(spark, store):
    constant_df = make_matrix_df(spark, np.ones((16, 17)), [0, 1] * 8)
    scored_df = experiments.compare_forest_with_boosting(
        constant_df, store, SMALL_FOREST, BoostingSettings(2)
    )
    assert scored_df.select("forest_proba", "boosted_proba").distinct().count() == 1
    assert (
        sorted_rows(experiments.fit_and_predict_logistic(constant_df, store), "proba")
        == [(0.5,)] * 16
    )


def test_forest_and_boosting_beat_past_deposits_baseline_on_holdout(
    spark, large_tables
):
    holdout_df = modelling.boosted_challenger(spark, large_tables).where(
        "subset = 'test'"
    )
    baseline_df = modelling.training_matrix(spark, large_tables).select("user_id", "pf")
    users_pdf = holdout_df.join(baseline_df, "user_id").toPandas()
    baseline_auc = pairwise_auc(users_pdf.pf, users_pdf.label)
    assert pairwise_auc(users_pdf.forest_proba, users_pdf.label) > baseline_auc
    assert pairwise_auc(users_pdf.boosted_proba, users_pdf.label) > baseline_auc


def test_challenger_comparison_writes_metrics_for_both_models(planted, store):
    boosting_settings = BoostingSettings(trees=3)
    scored_df = experiments.compare_forest_with_boosting(
        planted, store, SMALL_FOREST, boosting_settings
    )
    holdout_pdf = scored_df.where("subset = 'test'").toPandas()
    metrics_df = store.table(
        "challenger_metrics", experiments.CHALLENGER_METRICS_SCHEMA
    ).read()
    assert dict(sorted_rows(metrics_df, "model", "roc_acu")) == pytest.approx(
        {
            name: pairwise_auc(holdout_pdf[f"{name}_proba"], holdout_pdf.label)
            for name in ("forest", "boosted")
        }
    )


def test_rebalancing_changes_training_set_but_not_test_set(planted, store):
    counts = count_labels(planted)
    train_sizes = compute_train_sizes(counts)
    majority_size = compute_majority_size(train_sizes)
    results = sorted(
        experiments.compare_rebalancing_steps(planted, store, SMALL_FOREST).collect()
    )
    assert [row[:3] for row in results] == [
        ("none", train_sizes[0], train_sizes[1]),
        ("undersample", majority_size, train_sizes[1]),
        ("undersample_smote", majority_size, majority_size),
    ]
    for row in results:
        assert (row.tn + row.fp, row.fn + row.tp) == (
            counts[0] - train_sizes[0],
            counts[1] - train_sizes[1],
        )
        assert row.roc_acu > 0.95


def test_tuning_breaks_ties_by_simplicity_and_stores_best_model(planted, store):
    all_features_settings = replace(SMALL_FOREST, inputs_per_split=17)
    result_df = experiments.tune_forest_hyperparameters(
        planted, store, (1, 6, 7), (1, 500), 3, all_features_settings
    )
    results = {(row.max_depth, row.min_leaf_rows): row for row in result_df.collect()}
    assert len(results) == 6
    assert {row.n_train for row in results.values()} == {1600}
    assert results[7, 500].cv_auc == pytest.approx(0.5)
    assert results[1, 1].cv_auc <= results[6, 1].cv_auc == results[7, 1].cv_auc

    (best,) = [row for row in results.values() if row.is_best]
    assert best.cv_auc == max(row.cv_auc for row in results.values())
    assert best.max_depth < 7
    assert [row.test_auc for row in results.values() if row.test_auc] == [best.test_auc]
    assert best.test_auc > 0.95
    settings_df = store.model_table(
        experiments.TUNED_MODEL, "settings", experiments.SETTINGS_SCHEMA
    ).read()
    assert {("max_depth", best.max_depth), ("min_leaf_rows", 1)} <= set(
        sorted_rows(settings_df)
    )
    assert store.trees([experiments.TUNED_MODEL]).count() == SMALL_FOREST.trees


@pytest.mark.parametrize("tables", ["typical_tables", "odd_tables"])
def test_logistic_regression_matches_newtons_method(spark, request, store, tables):
    matrix_df = modelling.training_matrix(spark, request.getfixturevalue(tables))
    predictions_df = experiments.fit_and_predict_logistic(matrix_df, store)
    users_pdf = matrix_df.join(predictions_df.drop("label"), "user_id").toPandas()
    inputs = np.column_stack([users_pdf[list(MODEL_INPUTS)], np.ones(len(users_pdf))])
    penalty = np.diag([0.01] * 17 + [0.0])
    weights = np.zeros(18)
    for _ in range(25):
        proba = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (proba - users_pdf.label) / len(users_pdf) + penalty @ weights
        )
        hessian = (inputs.T * proba * (1 - proba)) @ inputs / len(users_pdf) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    np.testing.assert_allclose(users_pdf.proba, proba, rtol=0, atol=1e-7)
    weights_table = store.model_table(
        experiments.LOGISTIC_MODEL, "weights", experiments.WEIGHTS_SCHEMA
    )
    expected = dict(zip([*MODEL_INPUTS, "(intercept)"], weights))
    assert dict(sorted_rows(weights_table.read())) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        jobs.train_model_job,
        jobs.train_then_score_job,
        modelling.minority_neighbours,
        modelling.approx_minority_neighbours,
        modelling.smote_oversample,
        modelling.forest_holdout_predictions,
        modelling.forest_feature_importance,
        modelling.logistic_baseline,
        modelling.tune_forest,
        modelling.boosted_challenger,
        modelling.compare_rebalancing,
        quality.retraining_backtest,
        streams.stream_triggered_training,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
