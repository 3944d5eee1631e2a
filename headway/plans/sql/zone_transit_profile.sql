-- Projects by formulas 14-15 and 15-7 to 15-10 of Snyder's manual, and tests every point against every edge.
WITH ellipsoid AS (
    SELECT sqrt((2 - 1 / 298.257222101) / 298.257222101) AS e,
           [radians(40.66666666666666), radians(41.03333333333333), radians(40.16666666666666)] AS angles
), parallels AS (
    SELECT e, [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN angles] AS m,
           [tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2) FOR p IN angles] AS t
    FROM ellipsoid
), cone AS (
    SELECT e, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 / 0.3048006096012192 * m[1] / n / pow(t[1], n) AS reach,
           reach * pow(t[3], n) AS to_origin
    FROM parallels
), listed AS (
    SELECT line_no, route_id, NULL AS stop_id, latitude, longitude FROM bus_timepoints
    UNION ALL SELECT NULL, NULL, stop_id, stop_lat, stop_lon FROM subway_stations
), points AS MATERIALIZED (
    SELECT line_no, route_id, stop_id, radians(latitude) AS p, n * radians(longitude + 74) AS angle,
           reach * pow(tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2), n) AS radius,
           984250 + radius * sin(angle) AS px, to_origin - radius * cos(angle) AS py
    FROM listed, cone WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), polygons AS (
    SELECT locationid, unnest(zone_shape) AS rings, generate_subscripts(zone_shape, 1) AS polygon_no FROM taxi_zones
), rings AS (
    SELECT locationid, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons
), edges AS MATERIALIZED (
    SELECT locationid, polygon_no, ring_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM (SELECT * EXCLUDE ring, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
), tested AS (
    SELECT line_no, route_id, stop_id, locationid, polygon_no, ring_no,
           count_if((y1 > py) != (y2 > py) AND px < x1 + (x2 - x1) * (py - y1) / (y2 - y1)) % 2 = 1 AS is_around,
           bool_or((x2 - x1) * (py - y1) = (y2 - y1) * (px - x1)
                   AND px BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
    FROM points JOIN edges ON py BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
), placed AS MATERIALIZED (
    SELECT DISTINCT line_no, route_id, stop_id, locationid FROM tested
    GROUP BY line_no, route_id, stop_id, locationid, polygon_no
    HAVING list(ring_no) FILTER (is_around) = [1] AND NOT bool_or(touches)
), served AS (
    SELECT locationid, count(line_no) AS stops, count(DISTINCT route_id) AS routes, count(stop_id) AS platforms
    FROM placed GROUP BY ALL
), trains AS (
    SELECT locationid, count(*) AS events, count(DISTINCT trip_uid) AS runs
    FROM placed JOIN subway_stops USING (stop_id) GROUP BY ALL
)
SELECT locationid, borough, zone_name, coalesce(stops, 0) AS bus_stops, coalesce(routes, 0) AS bus_routes,
       coalesce(platforms, 0) AS subway_points, coalesce(events, 0) AS stop_events, coalesce(runs, 0) AS subway_runs,
       coalesce(yellow, 0) AS yellow_pickups, coalesce(green, 0) AS green_pickups, coalesce(fhv, 0) AS fhv_pickups
FROM taxi_zones LEFT JOIN served USING (locationid) LEFT JOIN trains USING (locationid)
LEFT JOIN (SELECT pulocationid AS locationid, count(*) AS yellow FROM ${yellow_etl} GROUP BY ALL) USING (locationid)
LEFT JOIN (SELECT pulocationid AS locationid, count(*) AS green FROM ${green_etl} GROUP BY ALL) USING (locationid)
LEFT JOIN (SELECT pulocationid AS locationid, count(*) AS fhv FROM ${fhv_etl} GROUP BY ALL) USING (locationid)
