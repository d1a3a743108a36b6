-- Successful logins with more than 5 failed ones of the same user in the 10 minutes before.
WITH l AS (SELECT DISTINCT * FROM login_events WHERE login_status IN ('SUCCESS', 'FAILED'))
SELECT s.seq, s.login_id, s.user_id, s.device, s.ip, s.event_time, count(*) AS failed_before
FROM l AS s
JOIN l AS f
  ON f.user_id = s.user_id AND f.login_status = 'FAILED'
 AND f.event_time < s.event_time AND f.event_time >= s.event_time - INTERVAL 10 MINUTE
WHERE s.login_status = 'SUCCESS'
GROUP BY ALL
HAVING count(*) > 5
