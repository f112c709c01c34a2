WITH numbered AS (
    SELECT seq, name, money,
        row_number() OVER (PARTITION BY name ORDER BY seq) AS rn
    FROM spend_events
    WHERE money IS NOT NULL
)
SELECT name, CAST((rn - 1) // 3 + 1 AS BIGINT) AS group_no,
    CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) / COUNT(money) AS avg, MAX(seq) AS last_seq
FROM numbered
GROUP BY name, (rn - 1) // 3
HAVING COUNT(*) = 3
