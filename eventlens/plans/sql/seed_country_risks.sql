-- Every distinct country of the user records; RU, CN and NG are HIGH, others LOW.
SELECT DISTINCT country, CASE WHEN country IN ('RU', 'CN', 'NG') THEN 'HIGH' ELSE 'LOW' END AS risk_level
FROM user_events
WHERE country IS NOT NULL
