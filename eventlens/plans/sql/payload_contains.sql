-- Login messages whose value bytes contain 'FAILED' (hex match aligned to whole bytes).
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "timestamp"
FROM topic_log
WHERE topic = 'login-events' AND value IS NOT NULL
  AND regexp_matches(hex(value), '^(..)*?4641494C4544')
