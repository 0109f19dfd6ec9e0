"""DuckDB reference SQL for the feature tables and reports."""

from depositcast.queries import shared_sql as sql

_SCORING_FEATURES_SQL = sql.features(sql.run_dates("2024-05-06"))
_TRAINING_ROWS_SQL = sql.training_rows(sql.run_dates("2024-05-01"))

SCORING_FEATURES = f"SELECT * FROM {_SCORING_FEATURES_SQL}"

TRAINING_SET = f"SELECT * FROM {_TRAINING_ROWS_SQL}"

SCORING_MATRIX = (
    f"SELECT * EXCLUDE (query_date) FROM {sql.feature_matrix(_SCORING_FEATURES_SQL)}"
)

WEEKLY_FEATURES = (
    f"SELECT * FROM {sql.features(sql.run_dates('2024-05-06', '2024-05-20'))}"
)

WEEKLY_TRAINING_SETS = f"""
SELECT * FROM {sql.training_rows(sql.run_dates("2024-03-11", "2024-05-20"))}
"""

RATES_BY_FEATURE_VALUE = f"""
WITH users AS MATERIALIZED {_TRAINING_ROWS_SQL}
SELECT feature, feature_value, count(*) AS n_users, sum(label)::BIGINT AS n_converted,
       avg(label) AS conversion_rate,
       avg(label) / (SELECT nullif(avg(label), 0) FROM users) AS lift
FROM users UNPIVOT (feature_value FOR feature IN ({sql.FEATURE_LIST}))
GROUP BY feature, feature_value
"""

POPULATION_DRIFT = f"""
WITH users AS (
    SELECT {sql.FEATURE_LIST}, true AS trained FROM {_TRAINING_ROWS_SQL}
    UNION ALL
    SELECT {sql.FEATURE_LIST}, false FROM {_SCORING_FEATURES_SQL}),
samples AS MATERIALIZED (FROM users UNPIVOT (x FOR feature IN ({sql.FEATURE_LIST}))),
shares AS (
    SELECT s.feature, avg((s.x <= v.x)::INT) FILTER (WHERE trained)
                      - avg((s.x <= v.x)::INT) FILTER (WHERE NOT trained) AS gap
    FROM samples s JOIN (SELECT DISTINCT feature, x FROM samples) v USING (feature)
    GROUP BY s.feature, v.x)
SELECT feature,
       avg(x) FILTER (WHERE trained) AS train_mean,
       stddev_pop(x) FILTER (WHERE trained) AS train_std,
       avg(x) FILTER (WHERE NOT trained) AS score_mean,
       stddev_pop(x) FILTER (WHERE NOT trained) AS score_std,
       any_value(distance) AS ks_distance
FROM samples
JOIN (SELECT feature, max(abs(gap)) AS distance FROM shares GROUP BY feature) USING (feature)
WHERE distance IS NOT NULL GROUP BY feature
"""
