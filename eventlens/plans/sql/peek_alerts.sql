-- The texts of the first 5 alert updates, numbered from 0.
WITH failed AS (
    SELECT DISTINCT seq, user_id, floor(epoch_ms(event_time) / 600000) AS w
    FROM login_events WHERE login_status = 'FAILED'
), counted AS (
    SELECT seq, row_number() OVER (PARTITION BY user_id, w ORDER BY seq) AS n FROM failed
)
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS INTEGER) AS "offset",
       'FRAUD_ALERT - Failed Attempts: ' || CAST(n AS VARCHAR) AS "value",
       'STRING' AS "type"
FROM counted WHERE n > 5
ORDER BY seq LIMIT 5
