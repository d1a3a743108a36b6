-- Validity ranges of country risk versions: until the next change of the country.
WITH c AS (SELECT DISTINCT * FROM country_risk_changes),
r AS (
    SELECT *, lead(event_time) OVER (PARTITION BY country ORDER BY event_time, seq) AS valid_to
    FROM c
)
SELECT seq, country, risk_level, event_time AS valid_from, valid_to
FROM r
WHERE risk_level IS NOT NULL
