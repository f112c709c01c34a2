WITH sums AS (
    SELECT (event_ms - (event_ms % 5000)) AS ws, name, SUM(CAST(money AS DECIMAL(38,10))) AS total
    FROM spend_events
    WHERE event_ms IS NOT NULL AND money IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
)
SELECT '[' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S') || '==>'
    || strftime(make_timestamp((ws + 5000) * 1000), '%Y-%m-%d %H:%M:%S') || '], '
    || name || '==>' || CAST(CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS VARCHAR) AS line
FROM sums
