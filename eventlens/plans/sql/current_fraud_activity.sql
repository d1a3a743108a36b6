-- Failed logins per user in the windows that end less than 24 hours before the newest failed login.
WITH failed AS (
    SELECT DISTINCT seq, user_id, event_time, time_bucket(INTERVAL 10 MINUTE, event_time, TIMESTAMP '2000-01-01') AS window_start
    FROM login_events WHERE login_status = 'FAILED'
)
SELECT user_id, count(DISTINCT window_start) AS held_windows, count(*) AS current_failed
FROM failed
WHERE window_start + INTERVAL 10 MINUTE > (SELECT max(event_time) FROM failed) - INTERVAL 24 HOUR
GROUP BY user_id
