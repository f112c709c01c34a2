-- Distinct app_access records whose bytes are UTF-8 text holding a JSON object.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM kafka_records
    WHERE topic = 'app_access'
),
texts AS (
    SELECT topic, "partition", "offset", try(decode(value)) AS txt
    FROM recs
),
objs AS (
    SELECT topic, "partition", "offset", CAST(txt AS JSON) AS j
    FROM texts
    WHERE json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
)
SELECT j->>'version' AS version, COALESCE(TRY_CAST(j->>'nu' AS INTEGER), 0) AS nu, COUNT(*) AS n
FROM objs
GROUP BY ALL
