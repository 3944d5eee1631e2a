WITH fares AS (
    SELECT pulocationid, dolocationid, fare_amount AS yellow, NULL AS fhv FROM yellow_trips WHERE fare_amount >= 1
    UNION ALL SELECT pulocationid, dolocationid, NULL, base_passenger_fare FROM fhv_trips WHERE base_passenger_fare >= 1
)
SELECT pulocationid, dolocationid,
       (SELECT zone_name FROM taxi_zones WHERE locationid = pulocationid) AS pu_zone,
       (SELECT zone_name FROM taxi_zones WHERE locationid = dolocationid) AS do_zone,
       count(yellow) AS yellow_count, count(fhv) AS fhv_count, avg(yellow) AS yellow_mean_fare, avg(fhv) AS fhv_mean_fare
FROM fares WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid HAVING yellow_count > 0 AND fhv_count > 0
ORDER BY count(*) DESC, pulocationid, dolocationid LIMIT 1000
