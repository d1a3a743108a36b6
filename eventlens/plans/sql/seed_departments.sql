-- Every distinct department id of the user records, named '<id> Department'.
SELECT DISTINCT department_id, department_id || ' Department' AS department_name,
       1000000.0::DOUBLE AS department_budget
FROM user_events
WHERE department_id IS NOT NULL
