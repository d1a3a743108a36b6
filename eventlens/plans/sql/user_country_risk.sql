-- User events with their country's risk level valid at the event's time (inner join).
WITH rc AS (SELECT DISTINCT * FROM country_risk_changes),
rr AS (
    SELECT *, lead(event_time) OVER (PARTITION BY country ORDER BY event_time, seq) AS valid_to
    FROM rc
),
rv AS (
    SELECT country, risk_level, event_time AS valid_from, valid_to FROM rr WHERE risk_level IS NOT NULL
),
u AS (SELECT DISTINCT seq, name, country, salary, event_time FROM user_events)
SELECT u.seq, u.name, u.country, u.salary, rv.risk_level
FROM u JOIN rv
  ON u.country = rv.country AND rv.valid_from <= u.event_time
 AND (rv.valid_to IS NULL OR u.event_time < rv.valid_to)
