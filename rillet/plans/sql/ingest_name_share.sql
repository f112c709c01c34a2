WITH r AS (SELECT epoch_ms(ingest_ts) AS t, name, money FROM spend_events),
w AS (SELECT (t - (t % 5000)) - k * 5000 AS ws, name, CAST(money AS DECIMAL(38, 10)) AS money FROM r, range(0, 2) AS s(k)),
every AS (SELECT ws, COUNT(*) AS all_n, CAST(SUM(money) AS DOUBLE) AS all_total FROM w GROUP BY ws)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, name,
    COUNT(*) AS n, CAST(SUM(money) AS DOUBLE) AS total, all_n, all_total, COUNT(*) / all_n AS share
FROM w JOIN every USING (ws)
GROUP BY ws, name, all_n, all_total
