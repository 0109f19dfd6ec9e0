"""Check that trained models roughly match or beat a baseline that ranks users by past deposits.

Every AUC lower bound is well above 0.5, so a model trained on shuffled labels would fail.
"""

import pytest

from depositcast.operators.features import labelled_features, user_features
from depositcast.operators.labels import build_predicted_week_labels
from depositcast.queries.catalogue import QUERIES
from depositcast.runtime import map_concurrently
from depositcast.sources.inputs import InputTables
from tests.comparing import pairwise_auc

QUERY_NAMES = (
    "tune_forest",
    "retraining_backtest",
    "stream_triggered_training",
    "compare_rebalancing",
    "train_model_job",
)


@pytest.fixture(scope="module")
def results(spark, large_tables) -> dict[str, list]:
    outputs = map_concurrently(
        spark, lambda name: QUERIES[name](spark, large_tables).collect(), QUERY_NAMES
    )
    return dict(zip(QUERY_NAMES, outputs))


@pytest.fixture(scope="module")
def log(spark, large_tables):
    return InputTables(spark, large_tables).sessions()


def compute_lower_bound(users_df, margin: float) -> float:
    users_pdf = users_df.select("pf", "label").toPandas()
    lower_bound = pairwise_auc(users_pdf.pf, users_pdf.label) - margin
    assert lower_bound > 0.55
    return lower_bound


@pytest.mark.parametrize("name", ["train_model_job", "stream_triggered_training"])
def test_monthly_models_meet_auc_lower_bound(results, log, name):
    assert "2024-05-01" in [run.training_date for run in results[name]]
    for run in results[name]:
        assert run.roc_acu >= compute_lower_bound(
            labelled_features(log, run.training_date), 0.1
        )


def test_backtest_meets_weekly_auc_lower_bounds(results, log):
    weeks = sorted({row.predicted_week for row in results["retraining_backtest"]})

    def compute_weekly_bound(week: str) -> float:
        labels_df = build_predicted_week_labels(log, [week])
        return compute_lower_bound(
            labels_df.join(user_features(log, week), "user_id"), 0.15
        )

    lower_bounds = dict(
        zip(weeks, map_concurrently(log.sparkSession, compute_weekly_bound, weeks))
    )
    assert (len(weeks), len(results["retraining_backtest"])) == (6, 8)
    for row in results["retraining_backtest"]:
        assert row.roc_acu >= lower_bounds[row.predicted_week]


def test_tuning_and_rebalancing_meet_baseline_auc(spark, large_tables, results):
    baseline_auc = compute_lower_bound(
        QUERIES["training_matrix"](spark, large_tables), 0
    )
    (best,) = [row for row in results["tune_forest"] if row.is_best]
    assert best.cv_auc > baseline_auc and best.test_auc == pytest.approx(
        best.cv_auc, abs=0.06
    )
    assert len({row.cv_auc for row in results["tune_forest"]}) == 6
    aucs = [row.roc_acu for row in results["compare_rebalancing"]]
    assert len(aucs) == 3 and min(aucs) >= baseline_auc - 0.01
