WITH parsed AS (
    SELECT tick_id, symbol, price,
        CASE WHEN regexp_full_match(time_text, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(time_text, '%d-%b-%y %H:%M:%S') END AS ts
    FROM price_ticks
),
quotes AS (
    SELECT symbol, ts, price, MIN(tick_id) AS tick_id
    FROM parsed
    WHERE ts IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
lagged AS (
    SELECT *, LAG(price, 1) OVER w AS p1, LAG(price, 2) OVER w AS p2, LAG(price, 3) OVER w AS p3,
        LAG(ts, 1) OVER w AS t1
    FROM quotes
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
),
marked AS (
    SELECT *, LAST_VALUE(CASE WHEN NOT (p1 IS NOT NULL AND price < p1) THEN ts END IGNORE NULLS)
        OVER (PARTITION BY symbol ORDER BY ts, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_ts
    FROM lagged
)
SELECT symbol, peak_ts AS start_ts, t1 AS bottom_ts, ts AS end_ts
FROM marked
WHERE p3 IS NOT NULL AND p1 < p2 AND p2 < p3 AND price > p2
