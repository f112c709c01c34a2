WITH r AS (SELECT epoch_ms(ingest_ts) AS t, name, money FROM spend_events)
SELECT make_timestamp((t - (t % 5000)) * 1000) AS window_start,
    make_timestamp(((t - (t % 5000)) + 5000) * 1000) AS window_end,
    name, COUNT(*) AS n, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM r
GROUP BY ALL
