SELECT (3 - bit_count(grouping(borough, service_zone, zone_name)))::INT AS depth, borough, service_zone, zone_name,
       count(*) AS trips, sum(paid)::DECIMAL(18, 2) AS revenue
FROM ${yellow_zoned_trips} GROUP BY ROLLUP (borough, service_zone, zone_name) HAVING trips > 0
