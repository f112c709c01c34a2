WITH timed AS (
    SELECT seq, name, event_ms,
        MAX(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM spend_events
    WHERE event_ms IS NOT NULL
)
SELECT seq, name, make_timestamp((event_ms - (event_ms % 10000)) * 1000) AS window_start,
    CASE WHEN seen IS NULL OR seen - 5000 < (event_ms - (event_ms % 10000)) + 9999 THEN 'on_time' ELSE 'late' END AS status
FROM timed
