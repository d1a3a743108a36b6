-- A failed login is late when its partition's stream time has reached its window end.
WITH failed AS (
    SELECT DISTINCT seq, user_id, topic_partition, event_time
    FROM login_events WHERE login_status = 'FAILED'
), timed AS (
    SELECT *, to_timestamp(floor(epoch_ms(event_time) / 600000) * 600) AS window_start,
           max(event_time) OVER (PARTITION BY topic_partition ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM failed
)
SELECT seq, user_id, topic_partition, event_time, window_start,
       coalesce(stream_time >= window_start + INTERVAL 10 MINUTE, false) AS is_late
FROM timed
