-- Live users and their salaries per department; every department and every id held is listed.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM user_events
), totals AS (
    SELECT department_id AS id, count(*) AS users, coalesce(sum(salary), 0) AS payroll
    FROM latest WHERE rn = 1 AND status IS DISTINCT FROM 'DELETED' GROUP BY department_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY seq DESC) AS rn
    FROM department_changes
), departments AS (
    SELECT * FROM ranked WHERE rn = 1 AND NOT (department_name IS NULL AND department_budget IS NULL)
)
SELECT coalesce(department_id, id) AS department_id, department_name, department_budget,
       coalesce(users, 0) AS users, coalesce(payroll, 0) AS payroll,
       coalesce(payroll, 0) / nullif(department_budget, 0) AS budget_share
FROM departments FULL JOIN totals ON department_id = id
