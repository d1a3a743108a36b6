-- Validity ranges of department versions: until the next change of the key.
WITH c AS (SELECT DISTINCT * FROM department_changes),
r AS (
    SELECT *, lead(event_time) OVER (PARTITION BY department_id ORDER BY event_time, seq) AS valid_to
    FROM c
)
SELECT seq, department_id, department_name, department_budget, event_time AS valid_from, valid_to
FROM r
WHERE NOT (department_name IS NULL AND department_budget IS NULL)
