"""Tests that approximate results stay within their stated error bounds."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from depositcast.operators.sketches import estimate_auc, find_heavy_hitters
from depositcast.queries import quality, quality_sql, scores, sessions
from depositcast.queries import shared_sql as sql
from depositcast.sources.inputs import InputTables
from tests.comparing import pairwise_auc, sorted_rows, run_sql

HITS_BY_USER_SQL = (
    f"SELECT user_id, count(*) FROM {sql.HITS} WHERE user_id IS NOT NULL GROUP BY 1"
)


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitter_bounds(result_df, exact: dict[str, int], share: float) -> None:
    total = sum(exact.values())
    rows = sorted_rows(result_df)
    assert {user for user, _, _ in rows} >= {
        user for user in exact if exact[user] >= share * total
    }
    for user, n_hits, total_hits in rows:
        assert total_hits == total
        assert exact[user] >= share / 2 * total
        assert 0 <= exact[user] - n_hits <= share / 4 * total


def test_approx_active_users_within_error_bounds(spark, folder):
    exact = run_sql(
        folder,
        f"""
        WITH visits AS (
            SELECT session_date, user_id, bool_or(is_conversion) AS converted
            FROM {sql.HITS} GROUP BY 1, 2),
        dates AS (
            SELECT unnest(generate_series(min(session_date), max(session_date),
                                          INTERVAL 1 DAY))::DATE + 1 AS as_of
            FROM web_sessions)
        SELECT as_of, count(DISTINCT user_id) AS scored,
               count(DISTINCT user_id) FILTER (WHERE session_date >= as_of - 7) AS labelled,
               count(DISTINCT user_id) FILTER (WHERE session_date >= as_of - 7 AND converted)
        FROM dates LEFT JOIN visits ON session_date BETWEEN as_of - 60 AND as_of - 1 GROUP BY 1""",
    )
    actual = sorted_rows(sessions.approx_active_users(spark, folder))
    for (day, *estimates), (exact_day, *counts) in zip(
        actual, sorted_rows(exact), strict=True
    ):
        assert day == exact_day
        for estimate, count in zip(estimates, counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_approx_heavy_users_within_error_bounds(spark, folder):
    exact = dict(sorted_rows(run_sql(folder, HITS_BY_USER_SQL)))
    assert_heavy_hitter_bounds(
        sessions.approx_heavy_users(spark, folder), exact, share=0.001
    )


def test_heavy_hitters_with_far_fewer_counters_than_users(
    spark, spread_out, typical_tables
):
    sessions_df = InputTables(spark, typical_tables).sessions().repartition(5)
    exact = dict(sorted_rows(run_sql(typical_tables, HITS_BY_USER_SQL)))
    assert_heavy_hitter_bounds(
        find_heavy_hitters(sessions_df, share=0.02), exact, share=0.02
    )


def test_approx_score_quantiles_within_rank_error(spark, folder):
    valid_pdf = run_sql(folder, f"FROM {sql.VALID_SCORES}").to_pandas()
    sorted_scores = {
        batch: np.sort(rows.proba) for batch, rows in valid_pdf.groupby("batch_id")
    }
    actual = sorted_rows(scores.approx_score_quantiles(spark, folder))
    assert [row[:2] for row in actual] == list(product(sorted_scores, range(1, 100)))
    assert actual == sorted(actual, key=lambda row: (row[0], row[2]))
    for batch, pct, cutoff, n_scores in actual:
        rank = n_scores * pct / 100
        tolerance = 0.001 * n_scores + 1
        assert n_scores == len(sorted_scores[batch])
        assert cutoff in sorted_scores[batch]
        assert np.searchsorted(sorted_scores[batch], cutoff, "left") <= rank + tolerance
        assert (
            np.searchsorted(sorted_scores[batch], cutoff, "right") >= rank - tolerance
        )


def test_approx_auc_matches_exact_auc_per_batch(spark, folder):
    exact = run_sql(
        folder,
        f"SELECT batch_id, tp + fn, tn + fp, roc_acu FROM ({quality_sql.BATCH_METRICS})",
    )
    estimates = sorted_rows(quality.approx_auc(spark, folder))
    for actual, expected in zip(estimates, sorted_rows(exact), strict=True):
        assert actual == pytest.approx(expected, abs=0.001)


def test_auc_estimate_is_accurate_for_narrow_score_range(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(100_000) < 0.05).astype(np.int64)
    probas = 0.25 + 1e-9 * rng.normal(labels)
    df = spark.createDataFrame(
        pa.table({"run": labels * 0, "proba": probas, "label": labels})
    )
    result = estimate_auc(df, ["run"]).first()
    assert result.auc_estimate == pytest.approx(pairwise_auc(probas, labels), abs=0.001)
