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
),
timed AS (
    SELECT j->>'event' AS event, TRY_CAST(j->>'time' AS BIGINT) AS time
    FROM objs
    WHERE TRY_CAST(j->>'time' AS BIGINT) IS NOT NULL
),
windows AS (
    SELECT event, (time - (time % 60000)) - k * 60000 AS ws
    FROM timed, range(0, 5) AS r(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
    event, COUNT(*) AS n
FROM windows
GROUP BY ALL
