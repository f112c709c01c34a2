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
,
timed AS (
    SELECT j->>'uid' AS uid, TRY_CAST(j->>'time' AS BIGINT) AS time
    FROM objs
    WHERE j->>'uid' IS NOT NULL AND TRY_CAST(j->>'time' AS BIGINT) IS NOT NULL
)
SELECT strftime(make_timestamp(time * 1000), '%Y%m%d') AS day, COUNT(DISTINCT uid) AS active_users,
    COUNT(*) AS events
FROM timed
GROUP BY 1
