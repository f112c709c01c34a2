SELECT make_timestamp((event_ms - (event_ms % 5000)) * 1000) AS window_start,
    make_timestamp(((event_ms - (event_ms % 5000)) + 5000) * 1000) AS window_end,
    name, MAX(money) AS max_money
FROM spend_events
WHERE event_ms IS NOT NULL
GROUP BY ALL
