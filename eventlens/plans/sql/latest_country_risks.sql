-- Current country risks: the highest-seq change per country, deletions removed.
WITH c AS (SELECT DISTINCT * FROM country_risk_changes),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY seq DESC) AS rn FROM c
)
SELECT country, risk_level, event_time AS updated_at
FROM ranked
WHERE rn = 1 AND risk_level IS NOT NULL
