WITH recs AS (
    SELECT DISTINCT "partition", "offset", value
    FROM kafka_records
    WHERE topic = 'app_access'
),
texts AS (
    SELECT try(decode(value)) AS raw, CASE WHEN json_valid(raw) THEN raw END AS txt FROM recs
),
events AS (
    SELECT CAST(txt AS JSON)->>'uid' AS uid, TRY_CAST(CAST(txt AS JSON)->>'time' AS BIGINT) AS t,
        CAST(txt AS JSON)->>'event' AS event
    FROM texts
    WHERE json_type(txt) = 'OBJECT'
),
marked AS (
    SELECT *, CASE WHEN t <= LAG(t) OVER (PARTITION BY uid ORDER BY t) + 1800000 THEN 0 ELSE 1 END AS fresh
    FROM events
    WHERE uid IS NOT NULL AND t IS NOT NULL
),
numbered AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY uid ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT uid, make_timestamp(MIN(t) * 1000) AS session_start, make_timestamp((MAX(t) + 1800000) * 1000) AS session_end,
    COUNT(*) AS events, COUNT(DISTINCT event) AS event_types
FROM numbered
GROUP BY uid, session
