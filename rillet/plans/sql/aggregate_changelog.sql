WITH running AS (
    SELECT seq, name, CAST(money AS DECIMAL(38,10)) AS m,
        SUM(CAST(money AS DECIMAL(38,10))) OVER w AS run,
        COUNT(*) OVER w AS k
    FROM spend_events
    WHERE money IS NOT NULL
    WINDOW w AS (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, false AS is_add, name, CAST(run - m AS DOUBLE) AS total FROM running WHERE k > 1
UNION ALL
SELECT seq, true AS is_add, name, CAST(run AS DOUBLE) AS total FROM running
