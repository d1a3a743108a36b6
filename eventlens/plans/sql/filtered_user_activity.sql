-- High-risk activity: salary over 100000, HIGH risk, FAILED, not a corporate device.
WITH rc AS (SELECT DISTINCT * FROM country_risk_changes),
rr AS (
    SELECT *, lead(event_time) OVER (PARTITION BY country ORDER BY event_time, seq) AS valid_to
    FROM rc
),
rv AS (
    SELECT country, risk_level, event_time AS valid_from, valid_to FROM rr WHERE risk_level IS NOT NULL
),
l AS (SELECT DISTINCT seq, user_id, login_id, login_status, device, event_time FROM login_events),
ue AS (SELECT DISTINCT seq, user_id, country, salary, status, event_time FROM user_events),
pairs AS (
    SELECT l.seq AS login_seq, ue.seq AS user_seq, l.user_id, l.login_id, l.login_status, l.device,
           ue.country, ue.salary, ue.status, l.event_time AS login_time, ue.event_time AS user_time
    FROM l JOIN ue
      ON l.user_id = ue.user_id
     AND ue.event_time BETWEEN l.event_time - INTERVAL 1 HOUR AND l.event_time + INTERVAL 1 HOUR
),
activity AS (
    SELECT p.login_seq, p.user_seq, p.user_id, p.login_id, p.login_status, p.device, p.country,
           p.salary, rv.risk_level, greatest(p.login_time, p.user_time) AS event_time
    FROM pairs p JOIN rv
      ON p.country = rv.country AND rv.valid_from <= greatest(p.login_time, p.user_time)
     AND (rv.valid_to IS NULL OR greatest(p.login_time, p.user_time) < rv.valid_to)
)
SELECT * FROM activity
WHERE salary > 100000 AND risk_level = 'HIGH' AND login_status = 'FAILED'
  AND device != 'CORPORATE_DEVICE'
