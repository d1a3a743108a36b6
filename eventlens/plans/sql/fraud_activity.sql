-- Failed logins per user over all windows, for every user in either table.
WITH ids AS (
    SELECT user_id FROM login_events UNION SELECT user_id FROM user_events
), failed AS (
    SELECT user_id, count(DISTINCT seq) AS total_failed
    FROM login_events WHERE login_status = 'FAILED' GROUP BY user_id
)
SELECT ids.user_id, CAST(coalesce(failed.total_failed, 0) AS BIGINT) AS total_failed
FROM ids LEFT JOIN failed ON ids.user_id = failed.user_id
