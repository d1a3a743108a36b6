-- The five logins with the smallest seq.
SELECT DISTINCT login_id, user_id, login_status, device, ip, login_time, event_time, seq,
       topic_partition
FROM login_events
ORDER BY seq
LIMIT 5
