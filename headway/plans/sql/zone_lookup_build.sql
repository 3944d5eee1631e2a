-- Latitudes come from Snyder's series (formula 3-5), where the Spark code iterates.
WITH ellipsoid AS (
    SELECT 6378137 / 0.3048006096012192e0 AS a, 1 / 298.257222101e0 AS f, f * (2 - f) AS e2, sqrt(e2) AS e,
           [radians(40.66666666666666), radians(41.03333333333333), radians(40.16666666666666)] AS phi
), parallels AS (
    SELECT a, e2, [cos(p) / sqrt(1 - e2 * sin(p) ** 2) FOR p IN phi] AS m,
           [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ** (e / 2) FOR p IN phi] AS t
    FROM ellipsoid
), cone AS (
    SELECT e2, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, a * m[1] / (n * t[1] ** n) AS af, af * t[3] ** n AS rho0
    FROM parallels
), corners AS (
    SELECT locationid, polygon_no, ring_no, corner_no, corner.x - 984250 AS east, rho0 - corner.y AS south,
           pi() / 2 - 2 * atan((sqrt(east ** 2 + south ** 2) / af) ** (1 / n)) AS chi,
           degrees(atan2(east, south) / n) AS x,
           degrees(chi + (e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360) * sin(2 * chi)
                   + (7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520) * sin(4 * chi)
                   + (7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120) * sin(6 * chi)
                   + 4279 * e2 ** 4 / 161280 * sin(8 * chi)) - 40.7 AS y
    FROM cone, taxi_zones, unnest(zone_shape) WITH ORDINALITY polygons(polygon, polygon_no),
         unnest(polygon) WITH ORDINALITY rings(ring, ring_no), unnest(ring) WITH ORDINALITY points(corner, corner_no)
), edges AS (
    SELECT *, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2, x * y2 - x2 * y AS wedge
    FROM corners WINDOW ring AS (PARTITION BY locationid, polygon_no, ring_no ORDER BY corner_no)
), rings AS (
    SELECT locationid, if(ring_no = 1, 1, -1) * sign(sum(wedge)) AS side, sum(wedge) AS area,
           sum((x + x2) * wedge) / 3 AS mx, sum((y + y2) * wedge) / 3 AS my
    FROM edges GROUP BY locationid, polygon_no, ring_no
)
SELECT locationid, borough, zone_name,
       sum(side * my) / nullif(sum(side * area), 0) + 40.7 AS latitude,
       sum(side * mx) / nullif(sum(side * area), 0) - 74 AS longitude
FROM taxi_zones LEFT JOIN rings USING (locationid) GROUP BY locationid, borough, zone_name
