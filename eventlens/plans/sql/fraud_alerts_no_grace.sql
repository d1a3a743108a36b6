-- Alerts counting only failed logins that were not late in their partition.
WITH failed AS (
    SELECT DISTINCT seq, user_id, topic_partition, event_time
    FROM login_events WHERE login_status = 'FAILED'
), timed AS (
    SELECT *, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start,
           max(event_time) OVER (PARTITION BY topic_partition ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM failed
), kept AS (
    SELECT * FROM timed
    WHERE NOT coalesce(stream_time >= window_start + INTERVAL 10 MINUTE, false)
)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS failed_count,
       'FRAUD_ALERT - Failed Attempts: ' || CAST(count(*) AS VARCHAR) AS alert
FROM kept
GROUP BY user_id, window_start
HAVING count(*) > 5
