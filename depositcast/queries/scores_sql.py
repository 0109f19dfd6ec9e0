"""DuckDB reference SQL for the score reports."""

from depositcast.queries import shared_sql as sql

_SCORING_FEATURES_SQL = sql.features(sql.run_dates("2024-05-06"))
_TRAINING_ROWS_SQL = sql.training_rows(sql.run_dates("2024-05-01"))

SCORE_HISTORY = f"""
SELECT predicted_week, user_id, proba, model
FROM {sql.weekly_scores(sql.run_dates("2024-03-04", "2024-05-20"))}
"""

TOP_REASONS = f"""
WITH steps AS MATERIALIZED {sql.decision_paths(sql.with_current_model(sql.feature_matrix(_SCORING_FEATURES_SQL)))},
everything AS (
    SELECT user_id, count(*) AS n_trees, unnest({sql.INPUTS}) AS input_name
    FROM steps WHERE feature IS NULL GROUP BY user_id),
credits AS (SELECT user_id, input_name, sum(credit) AS credit FROM steps GROUP BY 1, 2),
contributions AS (
    SELECT user_id, input_name, coalesce(credit, 0) / n_trees AS contribution
    FROM everything LEFT JOIN credits USING (user_id, input_name))
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY contribution DESC, input_name))::INT
           AS reason_rank,
       input_name, contribution
FROM contributions QUALIFY reason_rank <= 3
"""

_USERS_BY_EARLIER_MODEL = f"""(
    SELECT *, unnest((SELECT list(DISTINCT file_name_in_bucket) FROM model_registry
                      WHERE training_date < '2024-05-13')) AS model
    FROM {sql.feature_matrix(sql.features(sql.run_dates("2024-05-13")))})"""

CHAMPION_COMPARISON = f"""
WITH cases AS MATERIALIZED (
    SELECT model, model = {sql.latest_model_before("'2024-05-13'")} AS is_champion, user_id, proba, label
    FROM {sql.forest_scores(_USERS_BY_EARLIER_MODEL)}
    JOIN {sql.labels(sql.run_dates("2024-05-13"), 0, 6)} USING (user_id)),
disagreement AS (
    SELECT c.model, sum(((c.proba >= 0.5) <> (champion.proba >= 0.5))::INT)::BIGINT AS n_disagree
    FROM cases c LEFT JOIN (FROM cases WHERE is_champion) champion USING (user_id)
    GROUP BY c.model)
SELECT * FROM {sql.metrics("cases", "model, is_champion")} JOIN disagreement USING (model)
"""

SCALING_COMPARISON = f"""
SELECT user_id, refit.proba AS refit_proba, frozen.proba AS frozen_proba,
       (refit.proba >= 0.5) <> (frozen.proba >= 0.5) AS flipped
FROM {sql.forest_scores(sql.with_current_model(sql.feature_matrix(_SCORING_FEATURES_SQL)))} refit
JOIN {sql.forest_scores(sql.with_current_model(sql.feature_matrix(_SCORING_FEATURES_SQL, _TRAINING_ROWS_SQL)))} frozen
USING (user_id)
"""

TOP_AUDIENCE = f"""
SELECT user_id, row_number() OVER (ORDER BY proba DESC, user_id) AS audience_rank, proba, model
FROM stored_predictions
WHERE predicted_week = '2024-04-29' AND {sql.VALID_PROBA}
QUALIFY audience_rank <= ceil(count(*) OVER () / 10)
"""

WEEK_OVER_WEEK_DRIFT = f"""
WITH scores AS MATERIALIZED (
    SELECT predicted_week AS week, user_id, arg_max(proba, batch_id) AS proba
    FROM {sql.VALID_SCORES} GROUP BY 1, 2),
weeks AS (
    SELECT week AS predicted_week, lag(week) OVER (ORDER BY week) AS previous_week
    FROM (SELECT DISTINCT week FROM scores) QUALIFY previous_week IS NOT NULL),
sides AS MATERIALIZED (
    SELECT *, (week = predicted_week)::INT AS later
    FROM weeks JOIN scores ON week IN (predicted_week, previous_week)),
users AS (
    SELECT predicted_week, previous_week, a.proba AS was, b.proba AS now
    FROM (FROM sides WHERE later = 0) a
    FULL JOIN (FROM sides WHERE later = 1) b USING (predicted_week, previous_week, user_id)),
gaps AS (
    SELECT predicted_week, sum(later) OVER so_far / sum(later) OVER whole
                           - sum(1 - later) OVER so_far / sum(1 - later) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY predicted_week),
           so_far AS (PARTITION BY predicted_week ORDER BY proba))
SELECT predicted_week, previous_week,
       {sql.count_where("was IS NOT NULL AND now IS NOT NULL")} AS n_both,
       {sql.count_where("was IS NULL")} AS n_entered,
       {sql.count_where("now IS NULL")} AS n_left,
       {sql.count_where("was < 0.5 AND now >= 0.5")} AS n_up,
       {sql.count_where("was >= 0.5 AND now < 0.5")} AS n_down,
       avg(abs(now - was)) AS mean_abs_change,
       any_value(distance) AS ks_distance
FROM users
JOIN (SELECT predicted_week, max(abs(gap)) AS distance FROM gaps GROUP BY 1) USING (predicted_week)
GROUP BY predicted_week, previous_week
"""

FRESHNESS = f"""
SELECT *, model IS NOT DISTINCT FROM expected_model AS is_expected
FROM (SELECT *, (DATE '2024-05-06' - {sql.try_parse_date("predicted_week")})::INT AS age_days,
             {sql.latest_model_before("predicted_week")} AS expected_model
      FROM (SELECT predicted_week, model, count(*) AS n_users,
                   {sql.count_where("proba IS NULL")} AS n_without_proba
            FROM {sql.NORMALISED_PREDICTIONS} GROUP BY 1, 2))
"""

POINT_IN_TIME_ANSWERS = f"""
SELECT request_id, r.user_id, proba, model, predicted_week
FROM lookup_requests r
LEFT JOIN {sql.VALID_SCORES} s
  ON r.user_id = s.user_id AND predicted_week <= requested_at::DATE::VARCHAR
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY predicted_week DESC, batch_id DESC)
"""

DAILY_LOOKUP_COVERAGE = f"""
SELECT request_date, count(*) AS n_requests, count(DISTINCT r.user_id) AS n_users,
       {sql.count_where("r.user_id IS NULL")} AS n_missing_id,
       {sql.count_where("r.user_id IS NOT NULL AND p.user_id IS NULL")} AS n_unknown,
       {sql.count_where("predicted_week < (request_date - 6)::VARCHAR")} AS n_outdated,
       n_requests - n_missing_id - n_unknown - n_outdated AS n_current
FROM (SELECT DISTINCT *, requested_at::DATE AS request_date FROM lookup_requests) r
LEFT JOIN stored_predictions p ON r.user_id = p.user_id
GROUP BY request_date
"""
