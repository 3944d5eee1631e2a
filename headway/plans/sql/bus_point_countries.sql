-- The countries around each stop and route position, found by testing every edge.
WITH positions AS (
    SELECT longitude AS x, latitude AS y FROM bus_timepoints
    UNION SELECT longitude, latitude FROM ${bus_route_locations}
), edges AS (
    SELECT admin_name, iso_a2, polygon_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM countries, unnest(country_shape) WITH ORDINALITY polygons(polygon, polygon_no),
         unnest(polygon) WITH ORDINALITY rings(ring, ring_no)
), rings AS (
    SELECT x, y, admin_name, iso_a2, polygon_no, ring_no,
           bool_or(x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
                   AND (b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)) AS touched,
           count(*) FILTER ((a.y > y) <> (b.y > y) AND x < a.x + (y - a.y) / (b.y - a.y) * (b.x - a.x)) % 2 = 1 AS inside
    FROM positions JOIN edges ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y) GROUP BY ALL
)
SELECT DISTINCT x AS longitude, y AS latitude, admin_name AS country, iso_a2 AS country_iso
FROM rings GROUP BY x, y, admin_name, iso_a2, polygon_no
HAVING bool_or(inside AND ring_no = 1) AND NOT bool_or(touched OR (inside AND ring_no > 1))
