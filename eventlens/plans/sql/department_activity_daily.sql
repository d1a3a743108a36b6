-- Failed logins and alerts per day and the department that the user's latest event names.
WITH counts AS (
    SELECT user_id, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start, count(*) AS n
    FROM (SELECT DISTINCT seq, user_id, event_time FROM login_events WHERE login_status = 'FAILED')
    GROUP BY ALL
), placed AS (
    SELECT c.*, (SELECT struct_pack(d := u.department_id) FROM user_events u
                 WHERE u.user_id = c.user_id AND u.event_time < c.window_start + INTERVAL 10 MINUTE
                 ORDER BY u.event_time DESC, u.seq DESC LIMIT 1).d AS department_id
    FROM counts c
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY seq DESC) AS rn
    FROM department_changes
), departments AS (
    SELECT department_id, department_name FROM ranked
    WHERE rn = 1 AND NOT (department_name IS NULL AND department_budget IS NULL)
)
SELECT CAST(p.window_start AT TIME ZONE 'UTC' AS DATE) AS day, p.department_id, d.department_name,
       CAST(sum(n) AS BIGINT) AS failed_logins, count(*) FILTER (n > 5) AS alert_windows,
       count(DISTINCT user_id) FILTER (n > 5) AS alerted_users
FROM placed p LEFT JOIN departments d USING (department_id)
GROUP BY ALL
