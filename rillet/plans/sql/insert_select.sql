SELECT name, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total FROM spend_events GROUP BY name
