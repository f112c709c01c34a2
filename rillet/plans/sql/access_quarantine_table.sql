-- Distinct app_access records whose bytes aren't a JSON object, unchanged.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM kafka_records
    WHERE topic = 'app_access'
),
texts AS (
    SELECT *, try(decode(value)) AS txt FROM recs
)
SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id, value
FROM texts
WHERE json_type(CASE WHEN json_valid(txt) THEN txt END) IS DISTINCT FROM 'OBJECT'
