WITH cells AS (
    SELECT coalesce(pickup_hour, -1) AS pickup_hour, pulocationid, latitude, longitude, count(*) AS pickups
    FROM ${fhv_timed_trips} timed JOIN ${zone_lookup_build} ON locationid = pulocationid
    WHERE latitude IS NOT NULL GROUP BY pulocationid, latitude, longitude, ROLLUP (timed.pickup_hour)
)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY pickup_hour) AS weight
FROM cells QUALIFY pickup_hour = -1 OR sum(pickups) OVER (PARTITION BY pickup_hour) >= 50
