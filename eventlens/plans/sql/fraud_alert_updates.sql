-- Failed logins that lift their window's running count above 5.
WITH failed AS (
    SELECT DISTINCT seq, user_id, event_time FROM login_events WHERE login_status = 'FAILED'
), windowed AS (
    SELECT seq, user_id, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start
    FROM failed
), running AS (
    SELECT seq, user_id, window_start,
           row_number() OVER (PARTITION BY user_id, window_start ORDER BY seq) AS failed_count
    FROM windowed
)
SELECT seq, user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       failed_count, 'FRAUD_ALERT - Failed Attempts: ' || CAST(failed_count AS VARCHAR) AS alert
FROM running
WHERE failed_count > 5
