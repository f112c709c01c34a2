SELECT tick_id, split_part(time_text, ' ', 1) AS days, split_part(time_text, ' ', 2) AS hours
FROM price_ticks
WHERE contains(time_text, ' ')
