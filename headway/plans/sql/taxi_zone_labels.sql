-- The labels of each zone id on metered trips.
SELECT locationid, borough, zone_name, service_zone FROM taxi_zones WHERE locationid NOT IN (264, 265)
UNION ALL VALUES (264, 'Undefined', 'Undefined', 'Undefined'), (265, 'Outside NYC', 'Outside NYC', 'Outside NYC')
