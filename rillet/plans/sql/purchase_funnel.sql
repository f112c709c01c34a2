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
kept AS (
    SELECT * FROM events
    WHERE event IN ('browse', 'click', 'pay') AND uid IS NOT NULL AND t IS NOT NULL AND category IS NOT NULL
),
clicked AS (
    SELECT c.uid, c.category, c.t FROM kept c
    WHERE c.event = 'click' AND EXISTS (
        SELECT 1 FROM kept b WHERE b.event = 'browse' AND b.uid = c.uid AND b.category = c.category AND b.t <= c.t)
),
paid AS (
    SELECT p.uid, p.category FROM kept p
    WHERE p.event = 'pay' AND EXISTS (
        SELECT 1 FROM clicked c WHERE c.uid = p.uid AND c.category = p.category AND c.t <= p.t)
)
SELECT category, COUNT(DISTINCT uid) FILTER (event = 'browse') AS browsed,
    (SELECT COUNT(DISTINCT uid) FROM clicked c WHERE c.category = k.category) AS clicked,
    (SELECT COUNT(DISTINCT uid) FROM paid p WHERE p.category = k.category) AS paid
FROM kept k
GROUP BY category
