SELECT seq, name,
    CAST(SUM(CAST(money AS DECIMAL(38,10))) OVER (PARTITION BY name ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total
FROM spend_events
WHERE money IS NOT NULL
