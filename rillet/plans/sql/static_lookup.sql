SELECT v.seq, v.user, v.city_id, c.city_name
FROM city_visits v LEFT JOIN cities c ON v.city_id = c.city_id
