WITH texts AS (
    SELECT try(decode(value)) AS raw, CASE WHEN json_valid(raw) THEN raw END AS txt
    FROM (SELECT DISTINCT "partition", "offset", value FROM kafka_records WHERE topic = 'app_access')
),
events AS (
    SELECT CASE WHEN json_type(txt, '$.uid') = 'VARCHAR' THEN txt->>'$.uid' END AS uid,
        CASE WHEN json_type(txt, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(txt->>'$.time' AS BIGINT) END AS t,
        txt->>'$.event' AS event,
        CASE WHEN json_type(txt, '$.product.category') = 'VARCHAR' THEN txt->>'$.product.category' END AS category
    FROM texts
    WHERE json_type(txt) = 'OBJECT'
),
days AS (
    SELECT DISTINCT uid, CAST(make_timestamp(t * 1000) AS DATE) AS day
    FROM events
    WHERE uid IS NOT NULL AND t BETWEEN -62135596800000 AND 253402300799999
),
cohorts AS (SELECT uid, MIN(day) AS cohort_day FROM days GROUP BY uid),
sizes AS (SELECT cohort_day, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, COUNT(*) AS users, cohort_size,
    COUNT(*) / cohort_size AS rate
FROM days JOIN cohorts USING (uid) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
