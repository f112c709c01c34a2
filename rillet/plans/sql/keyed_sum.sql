WITH firsts AS (
    SELECT name, CAST(SUM(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total, MIN(seq) AS first_seq,
        arg_min({'book': book, 'event_ms': event_ms}, seq) AS first_row
    FROM spend_events
    GROUP BY name
)
SELECT name, total, first_seq, first_row.book AS book, first_row.event_ms AS event_ms
FROM firsts
