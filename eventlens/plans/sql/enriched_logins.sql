-- Every login with the latest user event at or before it, and the department and risk versions valid then.
WITH l AS (SELECT DISTINCT seq, login_id, user_id, login_status, device, ip, event_time FROM login_events),
ue AS (SELECT DISTINCT seq, user_id, name, country, department_id, salary, status, event_time FROM user_events),
latest AS (
    SELECT l.seq AS login_seq, ue.*,
           row_number() OVER (PARTITION BY l.seq ORDER BY ue.event_time DESC, ue.seq DESC) AS nth
    FROM l JOIN ue ON l.user_id = ue.user_id AND ue.event_time <= l.event_time
),
dv AS (
    SELECT *, lead(event_time) OVER (PARTITION BY department_id ORDER BY event_time, seq) AS valid_to
    FROM (SELECT DISTINCT * FROM department_changes)
),
cv AS (
    SELECT *, lead(event_time) OVER (PARTITION BY country ORDER BY event_time, seq) AS valid_to
    FROM (SELECT DISTINCT * FROM country_risk_changes)
)
SELECT l.seq, l.login_id, l.user_id, l.login_status, l.device, l.ip, l.event_time, p.seq AS profile_seq, p.name,
       p.country, p.department_id, p.salary, p.status, dv.department_name, dv.department_budget, cv.risk_level
FROM l
LEFT JOIN latest p ON p.login_seq = l.seq AND p.nth = 1
LEFT JOIN dv ON dv.department_id = p.department_id AND dv.event_time <= l.event_time
            AND (dv.valid_to IS NULL OR l.event_time < dv.valid_to)
LEFT JOIN cv ON cv.country = p.country AND cv.event_time <= l.event_time
            AND (cv.valid_to IS NULL OR l.event_time < cv.valid_to)
