-- Current departments: the highest-seq change per key, deletions removed.
WITH c AS (SELECT DISTINCT * FROM department_changes),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY seq DESC) AS rn FROM c
)
SELECT department_id, department_name, department_budget, event_time AS updated_at
FROM ranked
WHERE rn = 1 AND NOT (department_name IS NULL AND department_budget IS NULL)
