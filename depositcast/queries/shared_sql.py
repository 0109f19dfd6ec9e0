"""Shared fragments of the DuckDB reference SQL that tests use to validate the Spark queries.

They favour readability over performance and share no code or constants with the Spark jobs.
Subqueries are parenthesised and read from views named after the input tables.
"""

# Product columns of the feature table, followed by the scaled and binary model inputs.
PRODUCT_COLUMNS = [
    "acciones_ars",
    "plazos_fijos_usd",
    "plazos_fijos_ars",
    "bonos_usd",
    "bonos_ars",
    "fima_usd",
    "fima_ars",
    "cedears_ars",
    "cedears_usd",
]
SCALED_COLUMNS = ["transferencias", "distinct_sections", "pf"]
FLAG_INPUTS = [
    "acciones_ars",
    "bonos_usd",
    "bonos_ars",
    "plazos_fijos_usd",
    "plazos_fijos_ars",
    "fima_usd",
    "fima_ars",
    "cedears_ars",
    "cedears_usd",
    "inversor",
    "seccion_inversiones",
]
INPUTS = [*SCALED_COLUMNS, "user_type_1", "user_type_2", "user_type_3", *FLAG_INPUTS]
FEATURE_LIST = (
    f"n_porfolios, {', '.join(PRODUCT_COLUMNS)}, inversor, user_type, pf, transferencias, "
    "distinct_sections, seccion_inversiones"
)
METRIC_LIST = 'f1_score, "precision", recall, roc_acu, tn, fp, fn, tp'

# Parquet statistics exclude NaN, so DuckDB may optimise away a range check that NaN would fail.
VALID_PROBA = "(proba BETWEEN 0 AND 1 AND NOT isnan(proba))"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def indicator(condition: str) -> str:
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)::BIGINT"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def try_parse_date(date_str: str) -> str:
    is_iso_format = (
        rf"regexp_full_match({date_str}, '\d\d\d\d-\d\d-\d\d') AND {date_str} >= '0001'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({date_str} AS DATE) END"


def entries(dimensions: str, index: int) -> str:
    return f"list_filter({dimensions}, lambda entry: entry.index = {index})"


def dimension_value(dimensions: str, index: int) -> str:
    return f"({entries(dimensions, index)}[1]).value"


def run_dates(start_date: str, end_date: str | None = None) -> str:
    """Return SQL for a weekly `day` series from `start_date` to `end_date`, inclusive."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date or start_date}', INTERVAL 7 DAY)"
    return f"(SELECT unnest({series})::DATE AS day)"


def latest_model_before(date_str: str) -> str:
    return f"""(
    SELECT file_name_in_bucket FROM model_registry WHERE training_date < {date_str}
    ORDER BY training_date DESC, file_name_in_bucket DESC LIMIT 1)"""


SESSIONS = f"""(
    SELECT *, coalesce(len(hits), 0) AS n_hits,
           {dimension_value("custom_dimensions", 19)} AS user_id,
           coalesce({dimension_value("custom_dimensions", 2)}, 'NULL') AS user_type,
           coalesce({dimension_value("custom_dimensions", 35)}, 'no') AS inversor,
           {dimension_value("custom_dimensions", 36)} AS raw_portfolio
    FROM web_sessions)"""

HITS = f"""(
    SELECT visit_id, session_date, started_at, hit_no::INT AS hit_no, user_id,
           {dimension_value("hit.custom_dimensions", 4)} AS section,
           hit.event_info.event_category AS event_category,
           hit.event_info.event_action AS event_action,
           coalesce(event_action = 'Success' AND event_category = 'OP :: Constituir plazo fijo',
                    false) AS is_conversion,
           coalesce(event_action = 'Success' AND event_category = 'OP :: Transferencias a terceros',
                    false) AS is_transfer
    FROM (SELECT visit_id, session_date, started_at, user_id,
                 unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
          FROM {SESSIONS}))"""

CONVERSION_LABEL = indicator("bool_or(is_conversion)")


def latest_profiles(sessions: str, period: str) -> str:
    """Return SQL for the latest profile per `period` and user."""
    return f"""(
    SELECT {period} AS period, user_id, visit_date AS fecha, user_type, inversor,
           regexp_replace(replace(raw_portfolio, 'sin tenencia', 'sin_tenencia'), '^ ', '')
               AS portfolio
    FROM {sessions}
    WHERE n_hits > 0 AND user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {period}, user_id
        ORDER BY visit_date DESC NULLS LAST, user_type DESC, inversor DESC,
                 raw_portfolio DESC NULLS LAST))"""


def labels(dates: str, start_offset: int, end_offset: int) -> str:
    """Return SQL for labels per `day` and user, over `day + start_offset` to `day + end_offset`."""
    return f"""(
    SELECT day, user_id, {CONVERSION_LABEL} AS label
    FROM {HITS} JOIN {dates} ON session_date BETWEEN day + ({start_offset}) AND day + ({end_offset})
    WHERE user_id IS NOT NULL GROUP BY day, user_id)"""


def week_labels(time_column: str) -> str:
    return f"""(
    SELECT date_trunc('week', {time_column})::DATE AS week_start, user_id, {CONVERSION_LABEL} AS label
    FROM {HITS} WHERE user_id IS NOT NULL GROUP BY 1, 2)"""


def features(dates: str, start_offset: int = -60, end_offset: int = -1) -> str:
    """Return SQL for the feature table of each run date."""
    window_join = f"JOIN {dates} ON session_date BETWEEN day + ({start_offset}) AND day + ({end_offset})"
    product_flags = ", ".join(
        indicator(f"portfolio LIKE '%{name.replace('_', '-')}%'") + f" AS {name}"
        for name in PRODUCT_COLUMNS
    )
    return f"""(
    SELECT period::VARCHAR AS query_date, user_id,
           CASE WHEN portfolio IS NULL OR portfolio = 'sin_tenencia' THEN 0
                ELSE length(portfolio) - length(replace(portfolio, ' ', '')) + 1 END AS n_porfolios,
           {product_flags},
           {indicator("inversor = 'si'")} AS inversor,
           (CASE user_type WHEN 'MASIVO' THEN 1 WHEN 'EMINENT' THEN 2 ELSE 3 END)::BIGINT
               AS user_type,
           pf, transferencias, distinct_sections, seccion_inversiones
    FROM {latest_profiles(f"{SESSIONS} {window_join}", "day")}
    JOIN (SELECT day AS period, user_id,
                 {count_where("is_conversion")} AS pf,
                 {count_where("is_transfer")} AS transferencias,
                 count(DISTINCT section) AS distinct_sections,
                 {indicator("bool_or(section = 'inversiones')")} AS seccion_inversiones
          FROM {HITS} {window_join} GROUP BY day, user_id) USING (period, user_id))"""


def training_rows(dates: str) -> str:
    return f"""(
    SELECT f.*, l.label
    FROM {features(dates, -68, -8)} f
    JOIN {labels(dates, -7, -1)} l ON f.user_id = l.user_id AND f.query_date = l.day::VARCHAR)"""


def scales(rows: str, period: str) -> str:
    """Return SQL for each scaled column's mean and std dev (1 if constant), per `period`."""
    aggregations = ", ".join(
        f"avg({name}) AS {name}_center, "
        f"CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END AS {name}_spread"
        for name in SCALED_COLUMNS
    )
    return f"(SELECT {period} AS period, {aggregations} FROM {rows} GROUP BY 1)"


def feature_matrix(
    rows: str, fit_rows: str | None = None, keep: str = "query_date"
) -> str:
    """Return SQL for the model inputs, with scaling fitted on `fit_rows` or else per run date."""
    period = "'all'" if fit_rows else "query_date"
    columns = [
        f"({name} - {name}_center) / {name}_spread AS {name}" for name in SCALED_COLUMNS
    ]
    columns += [
        f"(user_type = {code})::INT::DOUBLE AS user_type_{code}" for code in (1, 2, 3)
    ]
    columns += [f"{name}::DOUBLE AS {name}" for name in FLAG_INPUTS]
    return f"""(
    WITH unscaled AS MATERIALIZED {rows}
    SELECT user_id, {", ".join(columns)}, {keep}
    FROM unscaled JOIN {scales(fit_rows or "unscaled", period)} ON period = {period})"""


def with_current_model(rows: str) -> str:
    return f"(SELECT *, {latest_model_before('query_date')} AS model FROM {rows})"


def decision_paths(user_features: str) -> str:
    """Return SQL for each node on a user's decision paths through the trees of their `model`,
    with the parent's split feature and the change in probability from the parent."""
    when_clauses = " ".join(f"WHEN '{name}' THEN u.{name}" for name in INPUTS)
    return f"""(
    WITH RECURSIVE
    walkers AS MATERIALIZED {user_features},
    tree_nodes AS MATERIALIZED (
        SELECT model, tree_id, generate_subscripts(nodes, 1) - 1 AS place,
               unnest(nodes, recursive := true)
        FROM model_trees),
    walk AS (
        SELECT u.query_date, u.user_id, n.*, NULL::VARCHAR AS input_name, 0::DOUBLE AS credit
        FROM walkers u JOIN tree_nodes n ON n.model = u.model AND n.place = 0
        UNION ALL
        SELECT s.query_date, s.user_id, n.*, s.feature, n.proba - s.proba
        FROM (SELECT w.*, CASE WHEN CASE w.feature {when_clauses} END <= w.threshold
                               THEN w.left_node ELSE w.right_node END AS next_place
              FROM walk w JOIN walkers u USING (query_date, user_id, model)
              WHERE w.feature IS NOT NULL) s
        JOIN tree_nodes n ON n.tree_id = s.tree_id AND n.place = s.next_place)
    SELECT * FROM walk)"""


def forest_scores(user_features: str) -> str:
    return f"""(
    SELECT user_id, avg(proba) AS proba, model, query_date AS predicted_week
    FROM {decision_paths(user_features)} WHERE feature IS NULL GROUP BY user_id, model, query_date)"""


def weekly_scores(dates: str) -> str:
    return forest_scores(with_current_model(feature_matrix(features(dates))))


def metrics(
    labelled_scores: str, group_keys: str, positive: str = "proba >= 0.5"
) -> str:
    """Return SQL for classification metrics per group, with AUC from the Mann-Whitney rank sum."""
    return f"""(
    SELECT {group_keys},
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_acu,
           tn, fp, fn, tp
    FROM (SELECT {group_keys}, sum(mid_rank * label) AS rank_sum,
                 {count_where(f"label = 0 AND NOT {positive}")} AS tn,
                 {count_where(f"label = 0 AND {positive}")} AS fp,
                 {count_where(f"label = 1 AND NOT {positive}")} AS fn,
                 {count_where(f"label = 1 AND {positive}")} AS tp
          FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY proba)
                          + (count(*) OVER (PARTITION BY {group_keys}, proba) - 1) / 2 AS mid_rank
                FROM {labelled_scores})
          GROUP BY {group_keys}))"""


def labelled_due_predictions(predictions: str, as_of: str) -> str:
    return f"""(
    SELECT p.*, l.label
    FROM {predictions} p JOIN {labels(run_dates(as_of), -7, -1)} l USING (user_id)
    WHERE predicted_week = (day - 7)::VARCHAR AND {VALID_PROBA})"""


CLEAN_ROWS = f"""(
    SELECT query_date, user_id, {FEATURE_LIST}, {indicator("trim(label, ' ') = '1'")} AS label
    FROM (SELECT * FROM training_extract WHERE COLUMNS(*) IS NOT NULL)
    WHERE trim(label, ' ') IN ('0', '1'))"""

TRAINING_MATRIX = feature_matrix(CLEAN_ROWS, CLEAN_ROWS, keep="label")

NORMALISED_PREDICTIONS = (
    f"(SELECT * REPLACE ({nan_to_null('proba')} AS proba) FROM stored_predictions)"
)

VALID_SCORES = f"(SELECT DISTINCT * FROM score_batches WHERE {VALID_PROBA})"

_BATCH_WEEKS = (
    f"(SELECT DISTINCT {try_parse_date('predicted_week')} AS day FROM score_batches)"
)

LABELLED_BATCH_SCORES = f"""(
    SELECT s.*, l.label
    FROM {VALID_SCORES} s JOIN {labels(_BATCH_WEEKS, 0, 6)} l
      ON s.user_id = l.user_id AND s.predicted_week = l.day::VARCHAR)"""
