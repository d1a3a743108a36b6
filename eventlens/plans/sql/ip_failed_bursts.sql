-- Addresses with more than 5 failed logins in a 10-minute window, and the accounts hit.
WITH failed AS (
    SELECT DISTINCT seq, user_id, ip, event_time
    FROM login_events WHERE login_status = 'FAILED' AND ip IS NOT NULL
), windowed AS (
    SELECT ip, user_id, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start
    FROM failed
)
SELECT ip, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS failed_count, count(DISTINCT user_id) AS distinct_users
FROM windowed
GROUP BY ip, window_start
HAVING count(*) > 5
