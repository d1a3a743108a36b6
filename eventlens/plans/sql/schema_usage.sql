-- Messages per topic and header schema id, with the registered subject and version.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log),
framed AS (
    SELECT topic, "timestamp",
           CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS raw_id
    FROM m
),
ids AS (
    SELECT topic, "timestamp",
           CAST(CASE WHEN raw_id >= 2147483648 THEN raw_id - 4294967296 ELSE raw_id END AS INTEGER) AS schema_id
    FROM framed
),
reg AS (SELECT DISTINCT schema_id, subject, version FROM schema_fields),
g AS (
    SELECT topic, schema_id, count(*) AS messages, min("timestamp") AS first_timestamp,
           max("timestamp") AS last_timestamp
    FROM ids GROUP BY topic, schema_id
)
SELECT g.topic, g.schema_id, reg.subject, reg.version, g.messages, g.first_timestamp,
       g.last_timestamp
FROM g LEFT JOIN reg ON g.schema_id = reg.schema_id
