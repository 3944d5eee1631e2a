SELECT row_number() OVER (ORDER BY lanes DESC, lane_type1)::INT AS place, *
FROM (SELECT coalesce(lane_type1, 'Unknown') AS lane_type1, count(*) AS lanes FROM bus_lanes GROUP BY ALL)
QUALIFY place <= 5
