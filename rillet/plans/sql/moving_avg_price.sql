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
)
SELECT tick_id, symbol, ts, price, CAST(SUM(CAST(price AS DECIMAL(38, 10))) OVER w AS DOUBLE) / COUNT(*) OVER w AS avg_price
FROM quotes
WINDOW w AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
