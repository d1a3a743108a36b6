-- Logins paired with user events of the same user at most one hour apart.
WITH l AS (SELECT DISTINCT seq, user_id, login_id, login_status, device, event_time FROM login_events),
ue AS (SELECT DISTINCT seq, user_id, country, salary, status, event_time FROM user_events),
pairs AS (
    SELECT l.seq AS login_seq, ue.seq AS user_seq, l.user_id, l.login_id, l.login_status, l.device,
           ue.country, ue.salary, ue.status, l.event_time AS login_time, ue.event_time AS user_time
    FROM l JOIN ue
      ON l.user_id = ue.user_id
     AND ue.event_time BETWEEN l.event_time - INTERVAL 1 HOUR AND l.event_time + INTERVAL 1 HOUR
)
SELECT * FROM pairs
