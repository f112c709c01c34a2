SELECT make_timestamp((event_ms - (event_ms % 5000)) * 1000) AS win_start,
    make_timestamp(((event_ms - (event_ms % 5000)) + 5000) * 1000) AS win_end,
    CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS moneys, COUNT(name) AS counts,
    CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) / COUNT(money) AS avgs
FROM spend_events
WHERE event_ms IS NOT NULL
GROUP BY ALL
