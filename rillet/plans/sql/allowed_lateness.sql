WITH timed AS (
    SELECT seq, name, event_ms, money, (event_ms - (event_ms % 6000)) AS ws,
        MAX(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM spend_events
    WHERE event_ms IS NOT NULL
),
tagged AS (
    SELECT *,
        CASE WHEN seen IS NULL OR seen - 2000 < ws + 5999 THEN 'on_time'
             WHEN seen - 2000 < ws + 5999 + 3000 THEN 'late_update'
             ELSE 'too_late' END AS status
    FROM timed
),
summed AS (
    SELECT *, SUM(CASE WHEN status <> 'too_late' THEN CAST(money AS DECIMAL(38,10)) END)
        OVER (PARTITION BY name, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM tagged
)
SELECT seq, name, make_timestamp(ws * 1000) AS window_start, status,
    CASE WHEN status = 'late_update' THEN CAST(run AS DOUBLE) END AS emitted_total
FROM summed
