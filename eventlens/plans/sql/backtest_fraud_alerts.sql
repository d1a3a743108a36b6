-- Alerts over the logins plus six FAILED logins per user at 2025-03-15 12:00 UTC.
WITH targets AS (SELECT DISTINCT user_id FROM user_events),
originals AS (
    SELECT DISTINCT seq, user_id, login_status, event_time FROM login_events
),
injected AS (
    SELECT user_id, 'FAILED' AS login_status, TIMESTAMPTZ '2025-03-15 12:00:00+00' AS event_time
    FROM targets, range(0, 6)
),
failed AS (
    SELECT user_id, event_time FROM originals WHERE login_status = 'FAILED'
    UNION ALL
    SELECT user_id, event_time FROM injected
),
alerts AS (
    SELECT user_id, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start,
           count(*) AS failed_count
    FROM failed GROUP BY 1, 2 HAVING count(*) > 5
)
SELECT a.user_id, a.window_start, a.window_start + INTERVAL 10 MINUTE AS window_end,
       a.failed_count, 'FRAUD_ALERT - Failed Attempts: ' || CAST(a.failed_count AS VARCHAR) AS alert,
       t.user_id IS NOT NULL AS is_target
FROM alerts a LEFT JOIN targets t ON a.user_id = t.user_id
