-- Enriched alerts per department, with the current department name and budget.
WITH rc AS (SELECT DISTINCT * FROM country_risk_changes),
rr AS (
    SELECT *, lead(event_time) OVER (PARTITION BY country ORDER BY event_time, seq) AS valid_to
    FROM rc
),
rv AS (
    SELECT country, risk_level, event_time AS valid_from, valid_to FROM rr WHERE risk_level IS NOT NULL
),
failed AS (
    SELECT DISTINCT seq, user_id, event_time FROM login_events WHERE login_status = 'FAILED'
),
alerts AS (
    SELECT user_id, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start,
           count(*) AS failed_count
    FROM failed GROUP BY 1, 2 HAVING count(*) > 5
),
prof AS (
    SELECT a.user_id, a.window_start, ue.name, ue.country, ue.department_id, ue.salary, ue.status,
           row_number() OVER (PARTITION BY a.user_id, a.window_start
                              ORDER BY ue.event_time DESC, ue.seq DESC) AS rn
    FROM alerts a JOIN (SELECT DISTINCT * FROM user_events) ue
      ON a.user_id = ue.user_id AND ue.event_time < a.window_start + INTERVAL 10 MINUTE
),
enriched AS (
    SELECT a.user_id, a.window_start, a.window_start + INTERVAL 10 MINUTE AS window_end,
           a.failed_count, p.name, p.country, p.department_id, p.salary, p.status, rv.risk_level
    FROM alerts a
    LEFT JOIN prof p ON a.user_id = p.user_id AND a.window_start = p.window_start AND p.rn = 1
    LEFT JOIN rv ON p.country = rv.country
     AND rv.valid_from <= a.window_start + INTERVAL 10 MINUTE
     AND (rv.valid_to IS NULL OR a.window_start + INTERVAL 10 MINUTE < rv.valid_to)
),
dc AS (SELECT DISTINCT * FROM department_changes),
dr AS (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY seq DESC) AS rn FROM dc),
d AS (
    SELECT department_id, department_name, department_budget FROM dr
    WHERE rn = 1 AND NOT (department_name IS NULL AND department_budget IS NULL)
),
g AS (
    SELECT department_id, count(*) AS alert_windows, count(DISTINCT user_id) AS alerted_users,
           CAST(sum(failed_count) AS BIGINT) AS failed_total
    FROM enriched GROUP BY department_id
)
SELECT g.department_id, g.alert_windows, g.alerted_users, g.failed_total, d.department_name,
       d.department_budget
FROM g LEFT JOIN d ON g.department_id = d.department_id
