SELECT tick_id, symbol,
    CASE WHEN regexp_full_match(time_text, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_text, '%d-%b-%y %H:%M:%S') END AS ts
FROM price_ticks
