SELECT book, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total, COUNT(*) AS rows
FROM spend_events
GROUP BY book
