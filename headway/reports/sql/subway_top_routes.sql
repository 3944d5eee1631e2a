SELECT row_number() OVER (ORDER BY count(*) DESC, route_id)::INT AS place, route_id, count(*) AS runs
FROM subway_trips WHERE route_id IS NOT NULL GROUP BY route_id QUALIFY place <= 10
