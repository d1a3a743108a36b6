-- Failed and successful logins per user in 30-minute windows starting every 5 minutes.
WITH l AS (SELECT DISTINCT seq, user_id, login_status, event_time FROM login_events),
w AS (
    SELECT l.*, to_timestamp((floor(epoch_ms(event_time) / 300000) - k) * 300) AS window_start
    FROM l, range(0, 6) AS t(k)
)
SELECT user_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) FILTER (WHERE login_status = 'FAILED') AS fail_count,
       count(*) FILTER (WHERE login_status = 'SUCCESS') AS success_count
FROM w
GROUP BY user_id, window_start
