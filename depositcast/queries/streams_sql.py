"""DuckDB queries for the expected output of each stream once all input has been processed."""

from depositcast.queries import jobs_sql, quality_sql
from depositcast.queries import shared_sql as sql

_LIVE_FEATURES_SQL = sql.features(sql.run_dates("2024-05-20"))

DISTINCT_SESSIONS_BY_DAY = """
SELECT session_date, count(*) AS n_sessions, count(DISTINCT visit_id) AS n_visits,
       sum(coalesce(len(hits), 0))::BIGINT AS n_hits
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY session_date
"""

_START_HOUR_COLUMNS = (
    "started_at::DATE AS start_date, hour(started_at)::INT AS start_hour"
)

HOURLY_TRAFFIC = f"""
SELECT start_date, start_hour, n_sessions, coalesce(n_hits, 0) AS n_hits,
       coalesce(transfers, 0) AS transferencias, coalesce(conversions, 0) AS pf
FROM (SELECT {_START_HOUR_COLUMNS}, count(*) AS n_sessions FROM web_sessions GROUP BY 1, 2)
LEFT JOIN (SELECT {_START_HOUR_COLUMNS}, count(*) AS n_hits, {sql.count_where("is_transfer")} AS transfers,
                  {sql.count_where("is_conversion")} AS conversions
           FROM {sql.HITS} GROUP BY 1, 2) USING (start_date, start_hour)
"""

LIVE_FEATURES = f"SELECT * FROM {_LIVE_FEATURES_SQL}"

LIVE_SCORES = f"""
SELECT * FROM {sql.forest_scores(sql.with_current_model(sql.feature_matrix(_LIVE_FEATURES_SQL, sql.CLEAN_ROWS)))}
"""

MERGED_SCORES = f"SELECT * EXCLUDE (last_batch_id) FROM ({jobs_sql.REPLAYED_BATCHES})"

STORED_ANSWERS = f"SELECT * EXCLUDE (message) FROM ({jobs_sql.LOOKUP_ANSWERS})"

LIVE_CONFUSION = f"SELECT batch_id, tn, fp, fn, tp FROM ({quality_sql.BATCH_METRICS})"
