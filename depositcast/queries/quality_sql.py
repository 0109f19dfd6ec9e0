"""DuckDB reference SQL for the model quality reports."""

from depositcast.queries import shared_sql as sql

_LABELLED_DUE_PREDICTIONS = sql.labelled_due_predictions(
    "stored_predictions", "2024-05-06"
)

PREDICTION_OUTCOMES = f"""
SELECT user_id, proba AS predicted_value, label AS true_value,
       {sql.indicator("proba >= 0.5")} AS prediction, model, predicted_week
FROM {_LABELLED_DUE_PREDICTIONS}
"""

SEGMENT_METRICS = f"""
WITH cases AS (
    SELECT coalesce(user_type, -1) AS user_type, coalesce(inversor, -1) AS inversor, proba, label
    FROM {_LABELLED_DUE_PREDICTIONS} LEFT JOIN {sql.features(sql.run_dates("2024-04-29"))} USING (user_id))
SELECT * FROM {sql.metrics("cases", "user_type, inversor")}
"""

EVALUATION_COVERAGE = f"""
SELECT CASE WHEN p.user_id IS NULL THEN 'none'
            WHEN predicted_week <> '2024-04-29' THEN 'other_week'
            WHEN {sql.VALID_PROBA} THEN 'due' ELSE 'invalid' END AS score_state,
       CASE label WHEN 1 THEN 'converted' WHEN 0 THEN 'active' ELSE 'inactive' END AS outcome,
       count(*) AS n_users
FROM stored_predictions p
FULL JOIN {sql.labels(sql.run_dates("2024-05-06"), -7, -1)} l ON p.user_id = l.user_id
GROUP BY 1, 2
"""

BATCH_METRICS = f"""
WITH cases AS MATERIALIZED {sql.LABELLED_BATCH_SCORES}
SELECT *
FROM (SELECT batch_id, max(model) AS file_name_in_bucket, max(predicted_week) AS predicted_week
      FROM cases GROUP BY batch_id)
JOIN {sql.metrics("cases", "batch_id")} USING (batch_id)
"""

_AGED_SCORES = f"""(
    SELECT *, {sql.try_parse_date("predicted_week")} + 7 * age_weeks AS day
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS age_weeks FROM {sql.VALID_SCORES}))"""

METRICS_BY_SCORE_AGE = f"""
WITH cases AS (
    FROM {_AGED_SCORES}
    JOIN {sql.labels(f"(SELECT DISTINCT day FROM {_AGED_SCORES})", 0, 6)} USING (day, user_id))
SELECT * FROM {sql.metrics("cases", "batch_id, age_weeks")}
"""

_THRESHOLD_CURVE_SQL = f"""(
    SELECT *, tp / (tp + fp) AS "precision", coalesce(tp / nullif(positives, 0), 0) AS recall,
           coalesce(fp / nullif(negatives, 0), 0) AS false_positive_rate,
           2 * tp / (tp + fp + positives) AS f1_score
    FROM (SELECT DISTINCT batch_id, proba AS threshold,
                 (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
                 sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
          FROM {sql.LABELLED_BATCH_SCORES}
          WINDOW whole AS (PARTITION BY batch_id),
                 above AS (PARTITION BY batch_id ORDER BY proba DESC)))"""

THRESHOLD_CURVES = f"""
SELECT batch_id, threshold, tp, fp, "precision", recall, false_positive_rate FROM {_THRESHOLD_CURVE_SQL}
"""

BEST_THRESHOLDS = f"""
SELECT batch_id, threshold, c.f1_score, c.precision, c.recall, c.tp + c.fp AS n_selected,
       d.f1_score AS default_f1_score
FROM {_THRESHOLD_CURVE_SQL} c JOIN {sql.metrics(sql.LABELLED_BATCH_SCORES, "batch_id")} d USING (batch_id)
QUALIFY 1 = row_number() OVER (PARTITION BY batch_id ORDER BY c.f1_score DESC, threshold DESC)
"""

DECILE_LIFT = f"""
WITH placed AS (
    SELECT batch_id, label, avg(label) OVER whole AS rate, sum(label) OVER whole AS positives,
           1 + 10 * (row_number() OVER (whole ORDER BY proba DESC, user_id) - 1)
               // count(*) OVER whole AS decile
    FROM {sql.LABELLED_BATCH_SCORES} WINDOW whole AS (PARTITION BY batch_id))
SELECT batch_id, decile::INT AS decile, count(*) AS n_cases, sum(label)::BIGINT AS n_positive,
       avg(label) / nullif(rate, 0) AS lift,
       sum(sum(label)) OVER (PARTITION BY batch_id ORDER BY decile) / nullif(positives, 0)
           AS cumulative_gain
FROM placed GROUP BY batch_id, decile, rate, positives
"""

AUC_STANDARD_ERRORS = f"""
WITH mid_ranks AS (
    SELECT batch_id, label,
           rank() OVER (PARTITION BY batch_id ORDER BY proba)
               + count(*) OVER (PARTITION BY batch_id, proba) / 2 AS among_all,
           rank() OVER (PARTITION BY batch_id, label ORDER BY proba)
               + count(*) OVER (PARTITION BY batch_id, label, proba) / 2 AS in_class,
           count(*) OVER (PARTITION BY batch_id)
               - count(*) OVER (PARTITION BY batch_id, label) AS other_class
    FROM {sql.LABELLED_BATCH_SCORES}),
classes AS (
    SELECT batch_id, label, avg((among_all - in_class) / other_class) AS mean_share_below,
           var_samp((among_all - in_class) / other_class) / count(*) AS variance
    FROM mid_ranks WHERE other_class >= 2 GROUP BY batch_id, label HAVING count(*) >= 2)
SELECT batch_id, sum(label * mean_share_below) AS roc_acu, sqrt(sum(variance)) AS std_error
FROM classes GROUP BY batch_id
"""

RELIABILITY_BINS = f"""
SELECT batch_id, least(floor(proba * 10), 9)::INT AS score_bin, count(*) AS n_cases,
       sum(label)::BIGINT AS n_positive, avg(proba) AS mean_proba, avg(label) AS conversion_rate,
       avg((proba - label) * (proba - label)) AS brier_score
FROM {sql.LABELLED_BATCH_SCORES} GROUP BY 1, 2
"""

_MEAN_METRICS = f"avg({sql.nan_to_null('roc_acu')}) AS auc, avg({sql.nan_to_null('f1_score')}) AS f1"

MODEL_HEALTH = f"""
WITH trained AS (
    SELECT file_name_in_bucket, count(*) AS runs, {_MEAN_METRICS}
    FROM (SELECT DISTINCT * FROM model_registry) GROUP BY 1),
weeks AS (
    SELECT file_name_in_bucket, predicted_week, {_MEAN_METRICS}
    FROM (SELECT DISTINCT * FROM evaluation_log) GROUP BY 1, 2)
SELECT file_name_in_bucket, coalesce(max(runs), 0) AS n_training_runs,
       count(predicted_week) AS n_weeks, max(t.auc) AS holdout_auc, max(t.f1) AS holdout_f1,
       avg(w.auc) AS live_auc, avg(w.f1) AS live_f1, min(w.auc) AS worst_live_auc
FROM trained t FULL JOIN weeks w USING (file_name_in_bucket) GROUP BY 1
"""
