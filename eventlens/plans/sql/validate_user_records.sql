-- Each distinct user record with the required fields it misses, in schema order.
WITH u AS (SELECT DISTINCT * FROM user_events),
r AS (
    SELECT seq, user_id,
           list_filter([
               CASE WHEN user_id IS NULL THEN 'missing:user_id' END,
               CASE WHEN name IS NULL THEN 'missing:name' END,
               CASE WHEN email IS NULL THEN 'missing:email' END,
               CASE WHEN country IS NULL THEN 'missing:country' END,
               CASE WHEN department_id IS NULL THEN 'missing:department_id' END,
               CASE WHEN salary IS NULL THEN 'missing:salary' END,
               CASE WHEN status IS NULL THEN 'missing:status' END,
               CASE WHEN created_timestamp IS NULL THEN 'missing:created_timestamp' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM u
)
SELECT seq, user_id, len(reasons) = 0 AS valid, reasons FROM r
