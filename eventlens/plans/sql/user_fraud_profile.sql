-- Latest profile per user with total failed logins, alert windows and the worst window.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM user_events
),
profile AS (SELECT * FROM ranked WHERE rn = 1),
failed AS (
    SELECT DISTINCT seq, user_id, event_time FROM login_events WHERE login_status = 'FAILED'
),
windows AS (
    SELECT user_id, floor(epoch_ms(event_time) / 600000) AS w, count(*) AS n
    FROM failed GROUP BY 1, 2
),
stats AS (
    SELECT user_id, sum(n) AS total_failed, count(*) FILTER (WHERE n > 5) AS alert_windows,
           max(n) AS max_window_failed
    FROM windows GROUP BY user_id
)
SELECT p.user_id, p.name, p.country, p.department_id, p.salary, p.status,
       CAST(coalesce(s.total_failed, 0) AS BIGINT) AS total_failed,
       CAST(coalesce(s.alert_windows, 0) AS BIGINT) AS alert_windows,
       CAST(coalesce(s.max_window_failed, 0) AS BIGINT) AS max_window_failed
FROM profile p LEFT JOIN stats s ON p.user_id = s.user_id
