-- The latest user record of every id seen in logins; found unless absent or DELETED.
WITH ids AS (SELECT DISTINCT user_id FROM login_events),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM user_events
),
latest AS (SELECT * FROM ranked WHERE rn = 1),
joined AS (
    SELECT ids.user_id, latest.user_id IS NOT NULL AND coalesce(latest.status <> 'DELETED', true) AS found,
           latest.*
    FROM ids LEFT JOIN latest ON ids.user_id = latest.user_id
)
SELECT user_id, found,
       CASE WHEN found THEN name END AS name, CASE WHEN found THEN email END AS email,
       CASE WHEN found THEN country END AS country,
       CASE WHEN found THEN department_id END AS department_id,
       CASE WHEN found THEN salary END AS salary, CASE WHEN found THEN status END AS status,
       CASE WHEN found THEN created_timestamp END AS created_timestamp
FROM (SELECT ids.user_id, j.found, j.name, j.email, j.country, j.department_id, j.salary,
             j.status, j.created_timestamp
      FROM ids JOIN joined j ON ids.user_id = j.user_id)
