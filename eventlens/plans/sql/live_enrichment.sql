-- User events with their department and login activity with its country risk, each as the dimension stood at
-- the event's time; changes more than 24 hours behind an earlier one are ignored.
WITH dc AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT DISTINCT * FROM department_changes)
),
dv AS (
    SELECT *, lead(event_time) OVER (PARTITION BY department_id ORDER BY event_time, seq) AS valid_to
    FROM dc WHERE newest IS NULL OR event_time >= newest - INTERVAL 24 HOUR
),
cc AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT DISTINCT * FROM country_risk_changes)
),
cv AS (
    SELECT *, lead(event_time) OVER (PARTITION BY country ORDER BY event_time, seq) AS valid_to
    FROM cc WHERE newest IS NULL OR event_time >= newest - INTERVAL 24 HOUR
),
l AS (SELECT DISTINCT seq, user_id, login_id, login_status, device, event_time FROM login_events),
ue AS (SELECT DISTINCT seq, user_id, name, country, department_id, salary, event_time FROM user_events),
pairs AS (
    SELECT l.seq AS login_seq, ue.seq AS user_seq, l.user_id, l.login_id, l.login_status, l.device, ue.country,
           ue.salary, greatest(l.event_time, ue.event_time) AS event_time
    FROM l JOIN ue
      ON l.user_id = ue.user_id
     AND ue.event_time BETWEEN l.event_time - INTERVAL 1 HOUR AND l.event_time + INTERVAL 1 HOUR
)
SELECT 'USER_ACTIVITY_STREAM' AS stream, p.login_seq, p.user_seq, p.user_id, p.login_id, p.login_status, p.device,
       NULL AS name, p.country, NULL AS department_id, p.salary, NULL AS department_name, NULL AS department_budget,
       cv.risk_level,
       coalesce(p.salary > 100000 AND cv.risk_level = 'HIGH' AND p.login_status = 'FAILED'
                AND p.device != 'CORPORATE_DEVICE', false) AS high_risk, p.event_time
FROM pairs p JOIN cv
  ON p.country = cv.country AND cv.event_time <= p.event_time AND (cv.valid_to IS NULL OR p.event_time < cv.valid_to)
 AND cv.risk_level IS NOT NULL
UNION ALL
SELECT 'USER_DEPARTMENT_STREAM', NULL, ue.seq, ue.user_id, NULL, NULL, NULL, ue.name, NULL, ue.department_id, ue.salary,
       dv.department_name, dv.department_budget, NULL, NULL, ue.event_time
FROM ue LEFT JOIN dv
  ON ue.department_id = dv.department_id AND dv.event_time <= ue.event_time
 AND (dv.valid_to IS NULL OR ue.event_time < dv.valid_to)
