-- Raw login messages mentioning FAILED, per key bytes and 10-minute window on timestamp.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log
    WHERE topic = 'login-events' AND value IS NOT NULL AND "key" IS NOT NULL
      AND regexp_matches(hex(value), '^(..)*?4641494C4544')
)
SELECT "key", to_timestamp(floor(epoch_ms("timestamp") / 600000) * 600) AS window_start,
       to_timestamp(floor(epoch_ms("timestamp") / 600000) * 600) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS failed_count,
       'FRAUD_ALERT - Failed Attempts: ' || CAST(count(*) AS VARCHAR) AS alert
FROM m
GROUP BY 1, 2
HAVING count(*) > 5
