WITH timed AS (
    SELECT name, event_ms, money,
        CASE WHEN event_ms - LAG(event_ms) OVER (PARTITION BY name ORDER BY event_ms) <= 5000 THEN 0 ELSE 1 END AS fresh
    FROM spend_events
    WHERE event_ms IS NOT NULL
),
numbered AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY name ORDER BY event_ms, fresh DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM timed
)
SELECT name, make_timestamp(MIN(event_ms) * 1000) AS session_start,
    make_timestamp((MAX(event_ms) + 5000) * 1000) AS session_end,
    COUNT(*) AS n, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM numbered
GROUP BY name, sid
