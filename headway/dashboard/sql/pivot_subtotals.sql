WITH cells AS (
    SELECT (2 - grouping(borough) - grouping(service_zone))::INT AS row_depth,
           (2 - grouping(hvfhs_license_num) - grouping(shared_match_flag))::INT AS column_depth,
           borough, service_zone, hvfhs_license_num, shared_match_flag, count(*) AS trips,
           avg(trip_miles) AS mean_miles, stddev_samp(trip_miles) AS std_miles
    FROM fhv_trips LEFT JOIN taxi_zones ON locationid = pulocationid
    GROUP BY ROLLUP (borough, service_zone), ROLLUP (hvfhs_license_num, shared_match_flag)
)
SELECT *, trips / max(trips) OVER (PARTITION BY row_depth, borough, service_zone) AS row_share,
       trips / max(trips) OVER (PARTITION BY column_depth, hvfhs_license_num, shared_match_flag) AS column_share,
       trips / max(trips) OVER () AS total_share
FROM cells WHERE trips > 0
