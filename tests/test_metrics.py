from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from depositcast.functions.scores import is_argmax_positive, meets_threshold
from depositcast.operators.calibration import calibrate, fit_isotonic_map
from depositcast.operators.metrics import (
    compute_classification_metrics,
    compute_metrics_from_counts,
)
from depositcast.operators.uncertainty import compute_auc_intervals
from depositcast.queries import quality, quality_sql, shared_sql
from depositcast.schemas import DOUBLE, LONG, PREDICTIONS, STRING, build_struct
from depositcast.sources.inputs import InputTables
from tests.builders import table
from tests.comparing import assert_tables_equal, pairwise_auc, sorted_rows, run_sql

CASES_SCHEMA = build_struct(model=STRING, proba=DOUBLE, label=LONG)
WORKED_EXAMPLE = [
    (0.9, 1),
    (0.7, 0),
    (0.5, 1),
    (0.5, 0),
    (0.3, 1),
    (0.2, 0),
    (0.1, 0),
    (0.1, 0),
]


def compute_metrics(spark, cases, decision_rule) -> tuple:
    df = table(spark, [("m", *case) for case in cases], CASES_SCHEMA)
    return tuple(compute_classification_metrics(df, ["model"], decision_rule).first())[
        1:
    ]


def reference_isotonic_fit(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute isotonic regression with the max-min formula: at each point, the maximum over
    interval starts of the minimum mean over interval ends."""
    cum_positives = np.r_[0, positives.cumsum()]
    cum_counts = np.r_[0, counts.cumsum()]
    fit = np.zeros(len(counts))
    for start in range(len(counts)):
        ends = slice(start + 1, None)
        means = (cum_positives[ends] - cum_positives[start]) / (
            cum_counts[ends] - cum_counts[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return fit


def assert_matches_isotonic_fit(actual_df, cases: pa.Table) -> None:
    counts = cases.to_pandas().groupby(["model", "proba"]).label.agg(["sum", "count"])
    rows = sorted(actual_df.collect())
    assert [tuple(row)[:3] for row in rows] == [
        (*key, n) for key, n in counts["count"].items()
    ]
    for model, points in groupby(rows, key=lambda row: row.model):
        expected = reference_isotonic_fit(*counts.loc[model].to_numpy().T)
        np.testing.assert_allclose(
            [row.calibrated for row in points], expected, atol=1e-12
        )


def test_metrics_match_worked_example(spark, spread_out):
    metrics = compute_metrics(spark, WORKED_EXAMPLE, meets_threshold())
    assert metrics == pytest.approx((4 / 7, 1 / 2, 2 / 3, 23 / 30, 3, 2, 1, 2))
    assert compute_metrics(spark, WORKED_EXAMPLE, is_argmax_positive())[4:] == (
        4,
        1,
        2,
        1,
    )


def test_single_class_has_null_auc_and_undefined_ratios_are_zero(spark):
    metrics = compute_metrics(spark, [(0.1, 0), (0.2, 0)], meets_threshold())
    assert metrics == (0.0, 0.0, 0.0, None, 2, 0, 0, 0)


def test_auc_is_exact_when_pair_counts_exceed_64_bits(spark):
    trillion = 10**12
    counts = [("m", 0.2, trillion, 3 * trillion), ("m", 0.8, 3 * trillion, trillion)]
    df = table(
        spark,
        counts,
        build_struct(model=STRING, proba=DOUBLE, positives=LONG, negatives=LONG),
    )
    assert (
        compute_metrics_from_counts(df, ["model"], meets_threshold()).first().roc_acu
        == 0.75
    )


def test_auc_interval_approximates_bootstrap(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(1500) < 0.12).astype(int)
    scores = np.round(rng.beta(2 + 2 * labels, 4), 2)
    cases_df = table(
        spark,
        [("m", *case) for case in zip(scores.tolist(), labels.tolist())],
        CASES_SCHEMA,
    )
    actual = compute_auc_intervals(cases_df, ["model"]).first()
    resamples = rng.integers(1500, size=(2000, 1500))
    bootstrap_aucs = [pairwise_auc(scores[idx], labels[idx]) for idx in resamples]
    assert actual.roc_acu == pytest.approx(pairwise_auc(scores, labels))
    assert actual.std_error == pytest.approx(np.std(bootstrap_aucs), rel=0.1)
    percentiles = np.percentile(bootstrap_aucs, [2.5, 97.5])
    assert [actual.ci_low, actual.ci_high] == pytest.approx(
        percentiles, abs=actual.std_error / 3
    )


def test_auc_interval_with_few_positives_matches_asymmetric_bootstrap(
    spark, spread_out
):
    rng = np.random.default_rng(3)
    scores = np.r_[0.99, 0.97, 0.9, 0.85, 0.35, np.round(rng.random(80), 2)]
    labels = np.repeat([1, 0], [5, 80])
    cases_df = table(
        spark,
        [("m", *case) for case in zip(scores.tolist(), labels.tolist())],
        CASES_SCHEMA,
    )
    actual = compute_auc_intervals(cases_df, ["model"]).first()
    resamples = [
        idx for idx in rng.integers(85, size=(10_000, 85)) if labels[idx].any()
    ]
    percentiles = np.percentile(
        [pairwise_auc(scores[idx], labels[idx]) for idx in resamples], [2.5, 97.5]
    )
    assert [actual.ci_low, actual.ci_high] == pytest.approx(percentiles, abs=0.03)
    assert actual.roc_acu - actual.ci_low > 1.3 * (actual.ci_high - actual.roc_acu)
    assert (
        compute_auc_intervals(cases_df.repartition(5), ["model"]).first()[-2:]
        == actual[-2:]
    )
    assert (
        compute_auc_intervals(cases_df, ["model"], seed=1).first()[-2:] != actual[-2:]
    )


@pytest.mark.parametrize("tables", ["typical_tables", "odd_tables", "empty_tables"])
def test_score_batch_auc_and_standard_error_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = quality.auc_confidence_interval(spark, data_dir).toArrow()
    estimates_df = spark.createDataFrame(actual.drop_columns(["ci_low", "ci_high"]))
    assert_tables_equal(
        estimates_df, run_sql(data_dir, quality_sql.AUC_STANDARD_ERRORS)
    )
    for low, auc, high in sorted_rows(actual, "ci_low", "roc_acu", "ci_high"):
        assert 0 <= low <= auc <= high <= 1


def test_isotonic_fit_pools_across_range_partitions(spark, spread_out):
    rng = np.random.default_rng(1)
    scores = np.round(rng.random(900), 3).tolist()
    rate_fns = {"rising": lambda p: p, "falling": lambda p: 1 - p, "never": lambda p: 0}
    rows = [
        (m, p, int(rng.random() < rate_fn(p)))
        for m, rate_fn in rate_fns.items()
        for p in scores
    ]
    cases_df = table(spark, [*rows, ("single", 0.4, 1)], CASES_SCHEMA)
    assert_matches_isotonic_fit(fit_isotonic_map(cases_df), cases_df.toArrow())


@pytest.mark.parametrize("tables", ["typical_tables", "odd_tables", "empty_tables"])
def test_score_batch_isotonic_calibration_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cases = run_sql(data_dir, f"FROM {shared_sql.LABELLED_BATCH_SCORES}")
    assert_matches_isotonic_fit(quality.isotonic_calibration(spark, data_dir), cases)


def test_calibration_uses_only_completed_weeks_and_reports_map_used(spark, spread_out):
    completed = [
        ("a", 0.2, 0),
        ("a", 0.6, 1),
        ("a", 0.6, 0),
        ("b", 0.6, 0),
        ("b", 0.6, 0),
    ]
    in_progress = [("a", 0.2, 1), ("new", 0.7, 1)]
    rows = [(*case, "2024-04-22") for case in completed] + [
        (*case, "2024-04-23") for case in in_progress
    ]
    cases_df = table(spark, rows, build_struct(CASES_SCHEMA, predicted_week=STRING))
    predictions = [
        ("u1", 0.1, "a"),
        ("u2", 0.5, "a"),
        ("u3", 0.6, "a"),
        ("u4", 0.7, "new"),
    ]
    scores_df = table(spark, [*predictions, ("u5", float("nan"), "a")], PREDICTIONS)

    def get_calibrated_rows(as_of: str) -> list[tuple]:
        calibrated_df = calibrate(scores_df, cases_df, as_of)
        return sorted_rows(
            calibrated_df, "user_id", "model", "calibrated", "calibration"
        )

    assert get_calibrated_rows("2024-04-29") == [
        ("u1", "a", 0.0, "own_model"),
        ("u2", "a", 0.0, "own_model"),
        ("u3", "a", 0.5, "own_model"),
        ("u4", "new", 0.25, "all_models"),
    ]
    assert get_calibrated_rows("2024-04-28") == [
        (user, model, p, "none") for user, p, model in predictions
    ]


def test_every_valid_prediction_gets_calibrated_probability(spark, typical_tables):
    valid_df = (
        InputTables(spark, typical_tables).predictions().where("proba BETWEEN 0 AND 1")
    )
    actual = quality.calibrated_predictions(spark, typical_tables).toArrow()
    assert sorted_rows(actual, *valid_df.columns) == sorted_rows(valid_df)
    assert all(0 <= proba <= 1 for (proba,) in sorted_rows(actual, "calibrated"))
