-- Every distinct app_access record, ok when it holds a JSON object.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM kafka_records
    WHERE topic = 'app_access'
),
texts AS (
    SELECT topic, "partition", "offset", try(decode(value)) AS txt
    FROM recs
),
marked AS (
    SELECT *, json_type(CASE WHEN json_valid(txt) THEN txt END) IS NOT DISTINCT FROM 'OBJECT' AS ok
    FROM texts
)
SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id,
    CASE WHEN ok THEN 'ok' ELSE 'bad' END AS status,
    CASE WHEN ok THEN CAST(txt AS JSON)->>'uid' END AS uid,
    CASE WHEN ok THEN CAST(txt AS JSON)->>'os' END AS os,
    CASE WHEN ok THEN CAST(txt AS JSON)->>'event' END AS event,
    CASE WHEN ok THEN COALESCE(TRY_CAST(CAST(txt AS JSON)->>'nu' AS INTEGER), 0) END AS nu,
    CASE WHEN ok THEN TRY_CAST(CAST(txt AS JSON)->>'time' AS BIGINT) END AS time
FROM marked
