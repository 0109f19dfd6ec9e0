"""DuckDB reference SQL for the production jobs."""

from depositcast.queries import shared_sql as sql


def _upsert_scores_sql(existing: str, scores: str) -> str:
    return f"""(
    SELECT * FROM {scores}
    UNION ALL BY NAME
    SELECT * FROM {existing} ANTI JOIN {scores} USING (user_id))"""


def _evaluation_sql(predictions: str, as_of: str) -> str:
    return f"""(
    WITH cases AS MATERIALIZED {sql.labelled_due_predictions(predictions, as_of)}
    SELECT (SELECT max(model) FROM cases) AS file_name_in_bucket, *
    FROM {sql.metrics("cases", "predicted_week")})"""


def _cycle_row_sql(existing: str, scores: str, as_of: str) -> str:
    return f"""
    SELECT run_date, file_name_in_bucket AS evaluated_model, {sql.METRIC_LIST},
           {sql.latest_model_before("run_date")} AS scoring_model,
           (SELECT count(*) FROM {scores} ANTI JOIN {existing} USING (user_id)) AS n_inserted,
           (SELECT count(*) FROM {scores} SEMI JOIN {existing} USING (user_id)) AS n_updated,
           (SELECT count(*) FROM {existing} ANTI JOIN {scores} USING (user_id)) AS n_kept
    FROM (SELECT '{as_of}' AS run_date) LEFT JOIN {_evaluation_sql(existing, as_of)} ON true"""


def _input_spec_row_sql(slot: int, name: str) -> str:
    if name in sql.SCALED_COLUMNS:
        scaling_params = (
            f"(SELECT {name}_center FROM fitted), (SELECT {name}_spread FROM fitted)"
        )
        return f"SELECT {slot}, '{name}', 'numeric', {scaling_params}"
    treatment = "passthrough" if name in sql.FLAG_INPUTS else "categorical"
    return f"SELECT {slot}, '{name}', '{treatment}', NULL, NULL"


SCORED_PREDICTIONS = f"""
WITH scores AS MATERIALIZED {sql.weekly_scores(sql.run_dates("2024-05-06"))}
SELECT * FROM {_upsert_scores_sql(sql.NORMALISED_PREDICTIONS, "scores")}
"""

LOOKUP_ANSWERS = f"""
SELECT request_id, r.user_id,
       CASE WHEN r.user_id IS NULL THEN 'missing_id'
            WHEN p.user_id IS NULL THEN 'unknown' ELSE 'found' END AS status,
       proba, predicted_week,
       CASE status WHEN 'missing_id' THEN 'Please insert a user_id'
                   WHEN 'unknown' THEN 'No data about user ' || r.user_id END AS message
FROM (SELECT DISTINCT * FROM lookup_requests) r LEFT JOIN {sql.NORMALISED_PREDICTIONS} p ON r.user_id = p.user_id
"""

WEEK_EVALUATION = f"SELECT * FROM {_evaluation_sql('stored_predictions', '2024-05-06')}"

FITTED_SLOTS = f"""
WITH fitted AS {sql.scales(sql.CLEAN_ROWS, "'all'")}
SELECT * FROM ({" UNION ALL ".join(_input_spec_row_sql(*slot) for slot in enumerate(sql.INPUTS))})
    AS slots (slot, input_name, treatment, center, spread)
"""

WEEKLY_CYCLE = f"""
WITH scores AS MATERIALIZED {sql.weekly_scores(sql.run_dates("2024-05-06", "2024-05-20"))},
first_scores AS (FROM scores WHERE predicted_week = '2024-05-06'),
second_scores AS (FROM scores WHERE predicted_week = '2024-05-13'),
third_scores AS (FROM scores WHERE predicted_week = '2024-05-20'),
after_first AS {_upsert_scores_sql("stored_predictions", "first_scores")},
after_second AS {_upsert_scores_sql("after_first", "second_scores")}
{_cycle_row_sql("stored_predictions", "first_scores", "2024-05-06")}
UNION ALL {_cycle_row_sql("after_first", "second_scores", "2024-05-13")}
UNION ALL {_cycle_row_sql("after_second", "third_scores", "2024-05-20")}
"""

_HAS_DUPLICATE_DIMENSIONS = " OR ".join(
    f"len({sql.entries('custom_dimensions', index)}) > 1" for index in (2, 19, 35, 36)
)

INGESTED_DAYS = f"""
SELECT session_date, {sql.count_where("NOT rejected")} AS n_accepted,
       {sql.count_where("rejected")} AS n_rejected,
       sum(CASE WHEN rejected THEN 0 ELSE n_hits END)::BIGINT AS n_hits
FROM (SELECT session_date, n_hits,
             coalesce({_HAS_DUPLICATE_DIMENSIONS} OR list_max(list_transform(
                 hits, lambda hit: len({sql.entries("hit.custom_dimensions", 4)}))) > 1,
                 false) AS rejected
      FROM {sql.SESSIONS})
GROUP BY session_date
"""

MERGED_OLDEST_BATCH = f"""
SELECT coalesce(b.user_id, p.user_id) AS user_id,
       coalesce({sql.nan_to_null("b.proba")}, p.proba) AS proba,
       coalesce(b.model, p.model) AS model,
       coalesce(b.predicted_week, p.predicted_week) AS predicted_week,
       CASE WHEN p.user_id IS NULL THEN 'inserted'
            WHEN b.user_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM {sql.NORMALISED_PREDICTIONS} p
FULL JOIN (SELECT DISTINCT * FROM score_batches
           WHERE batch_id = (SELECT min(batch_id) FROM score_batches)) b ON p.user_id = b.user_id
"""

REPLAYED_BATCHES = """
SELECT user_id,
       first(proba ORDER BY batch_id DESC NULLS LAST) FILTER (WHERE NOT isnan(proba)) AS proba,
       first(model ORDER BY batch_id DESC NULLS LAST) AS model,
       first(predicted_week ORDER BY batch_id DESC NULLS LAST) AS predicted_week,
       max(batch_id) AS last_batch_id
FROM (FROM score_batches UNION ALL BY NAME FROM stored_predictions)
GROUP BY user_id
"""

PLANNED_RUNS = f"""
WITH checked AS (
    SELECT *, CASE WHEN job NOT IN ('train', 'score', 'evaluate') THEN 'unknown_job'
                   WHEN date_arg IS NOT NULL AND {sql.try_parse_date("date_arg")} IS NULL THEN 'bad_date'
                   ELSE 'ok' END AS status
    FROM job_triggers),
dated AS (
    SELECT *, CASE WHEN status = 'ok' THEN coalesce(
                  {sql.try_parse_date("date_arg")}, fired_at::DATE - (job <> 'train')::INT) END AS as_of
    FROM checked)
SELECT trigger_id, status, as_of,
       strftime(as_of - CASE job WHEN 'train' THEN 68 WHEN 'score' THEN 60 END, '%Y%m%d')
           AS feature_from,
       strftime(as_of - CASE job WHEN 'train' THEN 8 WHEN 'score' THEN 1 END, '%Y%m%d')
           AS feature_to,
       CASE WHEN job <> 'score' THEN strftime(as_of - 7, '%Y%m%d') END AS label_from,
       CASE WHEN job <> 'score' THEN strftime(as_of - 1, '%Y%m%d') END AS label_to,
       (as_of - CASE job WHEN 'score' THEN 0 WHEN 'evaluate' THEN 7 END)::VARCHAR AS predicted_week,
       CASE job WHEN 'train' THEN 'prefix-' || as_of::VARCHAR || '.pkl'
                WHEN 'score' THEN {sql.latest_model_before("as_of::VARCHAR")} END AS model
FROM dated
"""

_ROUNDED_METRICS = ", ".join(
    f'round_even({sql.nan_to_null(f"r.{name}")} * 10000, 0) / 10000 AS "{name}"'
    for name in ("f1_score", "precision", "recall", "roc_acu")
)

ROUNDED_REGISTRY = f"""
SELECT training_date, file_name_in_bucket, {_ROUNDED_METRICS} FROM model_registry r
"""

RECOVERED_SESSIONS = f"""
WITH anonymous AS (
    SELECT visit_id, visitor_id, session_date, started_at,
           coalesce(len(list_filter(hits, lambda hit:
               hit.event_info.event_category = 'OP :: Constituir plazo fijo'
               AND hit.event_info.event_action = 'Success')), 0) AS pf
    FROM {sql.SESSIONS} WHERE user_id IS NULL),
answers AS (
    SELECT a.visitor_id, a.started_at, count(DISTINCT user_id) AS known,
           first(user_id ORDER BY s.started_at DESC, user_id DESC) AS user_id
    FROM (SELECT DISTINCT visitor_id, started_at FROM anonymous) a
    JOIN {sql.SESSIONS} s ON a.visitor_id = s.visitor_id AND s.started_at <= a.started_at
    WHERE user_id <> '' GROUP BY a.visitor_id, a.started_at)
SELECT visit_id, visitor_id, session_date, answers.user_id, coalesce(known, 0) AS n_known_users, pf,
       pf > 0 AND answers.user_id IS NOT NULL AND label IS DISTINCT FROM 1 AS adds_conversion
FROM anonymous LEFT JOIN answers USING (visitor_id, started_at)
LEFT JOIN {sql.week_labels("session_date")} l
  ON l.user_id = answers.user_id AND week_start = date_trunc('week', session_date)
"""
