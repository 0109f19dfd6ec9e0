"""DuckDB reference SQL for the deterministic training steps."""

from depositcast.queries import shared_sql as sql

CLEAN_TRAINING_ROWS = f"SELECT * FROM {sql.CLEAN_ROWS}"

TRAINING_MATRIX = f"SELECT * FROM {sql.TRAINING_MATRIX}"

_USERS_BY_MODEL = """(
    SELECT *, '' AS query_date, unnest((SELECT list(DISTINCT model) FROM model_trees)) AS model
    FROM users)"""

STORED_FOREST_METRICS = f"""
WITH users AS MATERIALIZED {sql.TRAINING_MATRIX},
cases AS (
    SELECT model, proba, label FROM {sql.forest_scores(_USERS_BY_MODEL)} JOIN users USING (user_id))
SELECT * FROM {sql.metrics("cases", "model", positive="proba > 0.5")}
"""
