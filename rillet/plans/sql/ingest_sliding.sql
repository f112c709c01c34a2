WITH r AS (SELECT epoch_ms(ingest_ts) AS t, money FROM spend_events),
w AS (SELECT (t - (t % 5000)) - k * 5000 AS ws, money FROM r, range(0, 2) AS s(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
    COUNT(*) AS n, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM w
GROUP BY ALL
