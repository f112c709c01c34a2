SELECT make_timestamp((event_ms - (event_ms % 5000)) * 1000) AS win_start,
    make_timestamp(((event_ms - (event_ms % 5000)) + 5000) * 1000) AS win_end,
    name, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS moneys
FROM spend_events
WHERE event_ms IS NOT NULL
GROUP BY ALL
