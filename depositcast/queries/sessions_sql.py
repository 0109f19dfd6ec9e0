"""DuckDB reference SQL for the session log queries."""

from depositcast.queries import shared_sql as sql

FLAT_HITS = f"SELECT * EXCLUDE (started_at) FROM {sql.HITS}"

DAILY_PROFILES = f"""
SELECT DISTINCT visit_date AS fecha, user_id, user_type, inversor, raw_portfolio AS portfolio
FROM {sql.SESSIONS} WHERE n_hits > 0
"""

LATEST_PROFILES = f"""
SELECT * EXCLUDE (period) FROM {sql.latest_profiles(sql.SESSIONS, "user_id")}
"""

PROFILE_PERIODS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY period)
              - row_number() OVER (PARTITION BY user_id, user_type, inversor, portfolio
                                   ORDER BY period) AS run
    FROM {sql.latest_profiles(sql.SESSIONS, "session_date")})
SELECT user_id, min(period) AS valid_from,
       lead(min(period)) OVER (PARTITION BY user_id ORDER BY min(period)) AS valid_to,
       user_type, inversor, portfolio, count(*) AS n_days
FROM numbered GROUP BY user_id, user_type, inversor, portfolio, run
"""

DAILY_ACTIVITY = f"""
SELECT session_date, user_id, {sql.count_where("hit_no = 1")} AS n_sessions, count(*) AS n_hits,
       {sql.count_where("is_transfer")} AS transferencias, {sql.count_where("is_conversion")} AS pf,
       count(DISTINCT section) AS distinct_sections,
       {sql.indicator("bool_or(section = 'inversiones')")} AS seccion_inversiones
FROM {sql.HITS} WHERE user_id IS NOT NULL GROUP BY session_date, user_id
"""

WEEKLY_LABELS = f"SELECT * FROM {sql.week_labels('session_date')}"

WEEKLY_SEGMENT_RATES = f"""
SELECT week_start, coalesce(code, 0)::BIGINT AS user_type, count(*) AS n_users,
       sum(label)::BIGINT AS n_converted, avg(label) AS conversion_rate
FROM (SELECT week_start, label,
             CASE user_type WHEN 'MASIVO' THEN 1 WHEN 'EMINENT' THEN 2 ELSE 3 END AS code
      FROM {sql.week_labels("session_date")} l
      JOIN {sql.latest_profiles(sql.SESSIONS, "date_trunc('week', session_date)::DATE")} p
        ON l.user_id = p.user_id AND week_start = period)
GROUP BY week_start, ROLLUP (code)
"""

LABELS_CHANGED_BY_LATENESS = f"""
SELECT week_start, user_id, by_shard.label AS label_by_shard, by_start.label AS label_by_start
FROM {sql.week_labels("session_date")} by_shard
FULL JOIN {sql.week_labels("started_at")} by_start USING (week_start, user_id)
WHERE by_shard.label IS DISTINCT FROM by_start.label
"""

AUDITED_DAYS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE
        AS session_date
    FROM web_sessions),
counted AS (
    SELECT session_date, count(*) AS n, {sql.count_where("user_id IS NULL")} AS anonymous,
           {sql.count_where("n_hits = 0")} AS hitless,
           {sql.count_where("started_at::DATE < session_date")} AS late
    FROM {sql.SESSIONS} GROUP BY 1),
different AS (
    SELECT session_date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM web_sessions)
    GROUP BY 1),
lost AS (
    SELECT session_date, count(*) AS conversions FROM {sql.HITS}
    WHERE user_id IS NULL AND is_conversion GROUP BY 1)
SELECT session_date, coalesce(n, 0) AS n_rows, coalesce(n - n_distinct, 0) AS n_copies,
       coalesce(anonymous, 0) AS n_anonymous, coalesce(hitless, 0) AS n_without_hits,
       coalesce(late, 0) AS n_late, coalesce(conversions, 0) AS n_anonymous_conversions
FROM calendar LEFT JOIN counted USING (session_date) LEFT JOIN different USING (session_date)
LEFT JOIN lost USING (session_date)
"""

_NORMALISE_TEXT_TEMPLATE = (
    r"regexp_replace(strip_accents(lower({})), '[\pM\pZ\p{{Cc}}\p{{Cf}}]', '', 'g')"
)

NEAR_MISSES = f"""
WITH seen (field, value) AS (
    SELECT 'event_category', event_category FROM {sql.HITS}
    UNION ALL SELECT 'event_action', event_action FROM {sql.HITS}
    UNION ALL SELECT 'section', section FROM {sql.HITS}
    UNION ALL SELECT 'user_type', user_type FROM {sql.SESSIONS}
    UNION ALL SELECT 'inversor', inversor FROM {sql.SESSIONS}
    UNION ALL SELECT 'portfolio', unnest(string_split(raw_portfolio, ' ')) FROM {sql.SESSIONS}),
wanted (field, expected) AS (
    VALUES ('event_category', 'OP :: Constituir plazo fijo'),
           ('event_category', 'OP :: Transferencias a terceros'), ('event_action', 'Success'),
           ('section', 'inversiones'), ('user_type', 'MASIVO'), ('user_type', 'EMINENT'),
           ('inversor', 'si')
    UNION ALL SELECT 'portfolio', replace(unnest({sql.PRODUCT_COLUMNS}), '_', '-'))
SELECT field, value, expected, count(*) AS n_occurrences
FROM seen JOIN wanted USING (field)
WHERE value <> expected AND {_NORMALISE_TEXT_TEMPLATE.format("value")} = {_NORMALISE_TEXT_TEMPLATE.format("expected")}
  AND NOT (field = 'portfolio' AND contains(value, expected))
GROUP BY field, value, expected
UNION ALL
SELECT 'portfolio', raw_portfolio, 'sin tenencia', count(*) FROM {sql.SESSIONS}
WHERE {_NORMALISE_TEXT_TEMPLATE.format("raw_portfolio")} = 'sintenencia'
  AND raw_portfolio NOT IN ('sin tenencia', ' sin tenencia')
GROUP BY raw_portfolio
"""

LINKED_GROUPS = f"""
WITH RECURSIVE
seen AS MATERIALIZED (SELECT DISTINCT visitor_id, user_id FROM {sql.SESSIONS} WHERE user_id <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM seen a JOIN seen b USING (visitor_id)),
reachable AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON r.other = l.user_id)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
"""

WEEKLY_DEPOSIT_FUNNEL = f"""
WITH steps AS (
    SELECT DISTINCT user_id, hit.event_info.event_action AS step,
           started_at + to_milliseconds(coalesce(hit.offset_ms, 0)) AS moment
    FROM (SELECT user_id, started_at, unnest(hits) AS hit FROM {sql.SESSIONS})
    WHERE user_id IS NOT NULL AND hit.event_info.event_category = 'OP :: Constituir plazo fijo'),
spans AS (
    SELECT user_id, moment AS opened_at,
           least(lead(moment) OVER (PARTITION BY user_id ORDER BY moment),
                 moment + INTERVAL 168 HOUR) AS closed_at
    FROM steps WHERE step = 'Start'),
attempts AS (
    SELECT a.user_id, opened_at, bool_or(step = 'Confirm') AS confirmed,
           coalesce(max(moment) FILTER (WHERE step = 'Success')
                    >= min(moment) FILTER (WHERE step = 'Confirm'), false) AS completed
    FROM spans a
    JOIN steps s ON a.user_id = s.user_id AND moment >= opened_at AND moment < closed_at
    GROUP BY a.user_id, opened_at),
judged AS (
    SELECT *, NOT completed AND EXISTS (
        SELECT 1 FROM attempts b
        WHERE b.user_id = a.user_id AND b.completed AND b.opened_at > a.opened_at
          AND b.opened_at < a.opened_at + INTERVAL 168 HOUR) AS recovered
    FROM attempts a)
SELECT date_trunc('week', opened_at)::DATE AS week_start, count(DISTINCT user_id) AS n_users,
       count(*) AS n_started, {sql.count_where("confirmed")} AS n_confirmed,
       {sql.count_where("completed")} AS n_completed, {sql.count_where("recovered")} AS n_recovered
FROM judged GROUP BY 1
"""
