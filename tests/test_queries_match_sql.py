"""Check that every query with a single correct result matches its reference SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from depositcast.queries import (
    features,
    features_sql,
    jobs,
    jobs_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.conftest import FORCE_SHUFFLE_CONF

SQL_BY_QUERY = {
    jobs.score_users_job: jobs_sql.SCORED_PREDICTIONS,
    jobs.lookup_probabilities_job: jobs_sql.LOOKUP_ANSWERS,
    jobs.evaluate_week_job: jobs_sql.WEEK_EVALUATION,
    jobs.publish_preprocessor_job: jobs_sql.FITTED_SLOTS,
    jobs.weekly_cycle_job: jobs_sql.WEEKLY_CYCLE,
    jobs.ingest_session_log: jobs_sql.INGESTED_DAYS,
    jobs.recover_anonymous_sessions_job: jobs_sql.RECOVERED_SESSIONS,
    jobs.upsert_predictions: jobs_sql.MERGED_OLDEST_BATCH,
    jobs.replay_score_batches: jobs_sql.REPLAYED_BATCHES,
    jobs.plan_job_runs: jobs_sql.PLANNED_RUNS,
    jobs.training_report: jobs_sql.ROUNDED_REGISTRY,
    sessions.flatten_hits: sessions_sql.FLAT_HITS,
    sessions.daily_profiles: sessions_sql.DAILY_PROFILES,
    sessions.latest_profiles: sessions_sql.LATEST_PROFILES,
    sessions.profile_history: sessions_sql.PROFILE_PERIODS,
    sessions.user_daily_activity: sessions_sql.DAILY_ACTIVITY,
    sessions.weekly_conversion_labels: sessions_sql.WEEKLY_LABELS,
    sessions.weekly_conversion_by_segment: sessions_sql.WEEKLY_SEGMENT_RATES,
    sessions.deposit_funnel: sessions_sql.WEEKLY_DEPOSIT_FUNNEL,
    sessions.late_session_label_changes: sessions_sql.LABELS_CHANGED_BY_LATENESS,
    sessions.session_log_audit: sessions_sql.AUDITED_DAYS,
    sessions.tracking_near_misses: sessions_sql.NEAR_MISSES,
    sessions.linked_user_groups: sessions_sql.LINKED_GROUPS,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.training_set: features_sql.TRAINING_SET,
    features.scoring_matrix: features_sql.SCORING_MATRIX,
    features.incremental_scoring_features: features_sql.WEEKLY_FEATURES,
    features.backfill_training_sets: features_sql.WEEKLY_TRAINING_SETS,
    features.conversion_rate_by_feature: features_sql.RATES_BY_FEATURE_VALUE,
    features.feature_drift: features_sql.POPULATION_DRIFT,
    modelling.clean_training_rows: modelling_sql.CLEAN_TRAINING_ROWS,
    modelling.training_matrix: modelling_sql.TRAINING_MATRIX,
    modelling.stored_model_metrics: modelling_sql.STORED_FOREST_METRICS,
    scores.backfill_weekly_scores: scores_sql.SCORE_HISTORY,
    scores.score_reasons: scores_sql.TOP_REASONS,
    scores.champion_challenger: scores_sql.CHAMPION_COMPARISON,
    scores.refit_scaling_effect: scores_sql.SCALING_COMPARISON,
    scores.top_audience: scores_sql.TOP_AUDIENCE,
    scores.score_drift: scores_sql.WEEK_OVER_WEEK_DRIFT,
    scores.prediction_freshness: scores_sql.FRESHNESS,
    scores.point_in_time_lookup: scores_sql.POINT_IN_TIME_ANSWERS,
    scores.lookup_coverage_daily: scores_sql.DAILY_LOOKUP_COVERAGE,
    quality.prediction_outcomes: quality_sql.PREDICTION_OUTCOMES,
    quality.metrics_by_segment: quality_sql.SEGMENT_METRICS,
    quality.evaluation_coverage: quality_sql.EVALUATION_COVERAGE,
    quality.evaluate_score_batches: quality_sql.BATCH_METRICS,
    quality.score_decay: quality_sql.METRICS_BY_SCORE_AGE,
    quality.roc_pr_curve: quality_sql.THRESHOLD_CURVES,
    quality.best_f1_threshold: quality_sql.BEST_THRESHOLDS,
    quality.decile_lift: quality_sql.DECILE_LIFT,
    quality.calibration_bins: quality_sql.RELIABILITY_BINS,
    quality.model_health_report: quality_sql.MODEL_HEALTH,
    streams.stream_ingest_sessions: streams_sql.DISTINCT_SESSIONS_BY_DAY,
    streams.stream_hourly_conversions: streams_sql.HOURLY_TRAFFIC,
    streams.stream_scoring_features: streams_sql.LIVE_FEATURES,
    streams.stream_score_users: streams_sql.LIVE_SCORES,
    streams.stream_upsert_predictions: streams_sql.MERGED_SCORES,
    streams.stream_lookups: streams_sql.STORED_ANSWERS,
    streams.stream_live_evaluation: streams_sql.LIVE_CONFUSION,
}


@pytest.fixture(scope="module", params=["typical_tables", "odd_tables", "empty_tables"])
def comparisons(request, spark) -> Iterator[dict[object, Future]]:
    """Yield a comparison future for each selected query on one dataset. Small queries leave most
    cores idle, so several run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_tables":
        for key, value in FORCE_SHUFFLE_CONF.items():
            session.conf.set(key, value)

    def assert_matches_sql(query) -> None:
        expected = run_sql(data_dir, SQL_BY_QUERY[query])
        assert len(expected) > 0 or request.param == "empty_tables"
        assert_tables_equal(query(session, data_dir), expected)

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(assert_matches_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
