-- Logins whose status is exactly FAILED, one row per distinct seq.
SELECT DISTINCT login_id, user_id, login_status, device, ip, login_time, event_time, seq,
       topic_partition
FROM login_events
WHERE login_status = 'FAILED'
