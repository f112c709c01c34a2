SELECT seq, name, CASE WHEN name = 'guest' THEN 0 WHEN name = ' Guest ' THEN 1 ELSE 2 END AS partition_id
FROM spend_events
