-- Running failed count of each (user, window) after each failed login, in seq order.
WITH failed AS (
    SELECT DISTINCT seq, user_id, event_time FROM login_events WHERE login_status = 'FAILED'
), windowed AS (
    SELECT seq, user_id, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start
    FROM failed
)
SELECT seq, user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       row_number() OVER (PARTITION BY user_id, window_start ORDER BY seq) AS running_count
FROM windowed
