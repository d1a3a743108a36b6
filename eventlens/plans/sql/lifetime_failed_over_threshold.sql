-- Users with more than 5 distinct failed logins in total.
SELECT user_id, count(DISTINCT seq) AS failed_count
FROM login_events
WHERE login_status = 'FAILED'
GROUP BY user_id
HAVING count(DISTINCT seq) > 5
