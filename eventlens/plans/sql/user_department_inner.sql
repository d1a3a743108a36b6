-- User events whose department has a version valid at the event's time.
WITH c AS (SELECT DISTINCT * FROM department_changes),
r AS (
    SELECT *, lead(event_time) OVER (PARTITION BY department_id ORDER BY event_time, seq) AS valid_to
    FROM c
),
v AS (
    SELECT department_id, department_name, department_budget, event_time AS valid_from, valid_to
    FROM r WHERE NOT (department_name IS NULL AND department_budget IS NULL)
),
u AS (SELECT DISTINCT seq, department_id, user_id, name, salary, event_time FROM user_events)
SELECT u.seq, u.name, u.salary, v.department_name, v.department_budget
FROM u JOIN v
  ON u.department_id = v.department_id AND v.valid_from <= u.event_time
 AND (v.valid_to IS NULL OR u.event_time < v.valid_to)
