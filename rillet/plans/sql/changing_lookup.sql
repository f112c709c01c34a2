WITH latest AS (
    SELECT v.seq, arg_max({'name': u.city_name}, u.seq) AS upd
    FROM city_visits v JOIN city_updates u ON v.city_id = u.city_id AND u.seq <= v.seq
    GROUP BY v.seq
)
SELECT v.seq, v.user, v.city_id, CASE WHEN l.upd IS NULL THEN '' ELSE l.upd.name END AS city_name
FROM city_visits v LEFT JOIN latest l ON v.seq = l.seq
