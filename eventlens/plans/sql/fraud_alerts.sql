-- Windows of 10 minutes per user holding more than 5 distinct failed logins.
WITH failed AS (
    SELECT DISTINCT seq, user_id, event_time
    FROM login_events
    WHERE login_status = 'FAILED'
), windowed AS (
    SELECT user_id,
           to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start
    FROM failed
)
SELECT user_id,
       window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS failed_count,
       'FRAUD_ALERT - Failed Attempts: ' || CAST(count(*) AS VARCHAR) AS alert
FROM windowed
GROUP BY user_id, window_start
HAVING count(*) > 5
