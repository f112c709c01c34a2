WITH timed AS (
    SELECT name, money, event_ms - (event_ms % 10000) AS start_ms,
        MAX(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM spend_events
    WHERE event_ms IS NOT NULL
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 10000) * 1000) AS window_end, name,
    CAST(SUM(CAST(money AS DECIMAL(38, 10))) AS DOUBLE) AS total
FROM timed
WHERE seen IS NULL OR seen - 5000 < start_ms + 9999
GROUP BY start_ms, name
