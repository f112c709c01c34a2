WITH timed AS (
    SELECT epoch_us(ingest_ts) AS t, money,
        CASE WHEN epoch_us(ingest_ts) - LAG(epoch_us(ingest_ts)) OVER (ORDER BY epoch_us(ingest_ts)) <= 5000000 THEN 0 ELSE 1 END AS fresh
    FROM spend_events
),
numbered AS (
    SELECT *, SUM(fresh) OVER (ORDER BY t, fresh DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM timed
)
SELECT make_timestamp(MIN(t)) AS session_start, make_timestamp(MAX(t) + 5000000) AS session_end,
    COUNT(*) AS n, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM numbered
GROUP BY sid
