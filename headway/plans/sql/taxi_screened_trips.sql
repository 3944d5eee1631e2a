-- Each distinct, current trip after its repairs, with the reason why it is unusable, if it is.
WITH trips AS (
    SELECT DISTINCT * FROM ${taxi_raw_trips}
    WHERE fleet = 'green' OR pickup_datetime IS NULL OR year(pickup_datetime) >= 2024
), usual_count AS (
    SELECT DISTINCT ON (fleet, pulocationid) fleet, pulocationid, passenger_count AS usual_count
    FROM trips WHERE passenger_count BETWEEN 1 AND 6 GROUP BY 1, 2, 3 ORDER BY count(*) DESC, 3
), usual_flag AS (
    SELECT DISTINCT ON (fleet) fleet, store_and_fwd_flag AS usual_flag
    FROM trips WHERE store_and_fwd_flag IN ('Y', 'N') GROUP BY 1, 2 ORDER BY count(*) DESC, 2
), usual_type AS (
    SELECT trip_type FROM trips WHERE trip_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), filled AS (
    SELECT trips.* REPLACE (
        coalesce(trip_type, (FROM usual_type)) AS trip_type,
        coalesce(ratecodeid, 99) AS ratecodeid,
        if(fleet = 'green', coalesce(payment_type, 5), payment_type) AS payment_type,
        if(passenger_count BETWEEN 1 AND 6, passenger_count, coalesce(usual_count, 1)) AS passenger_count,
        if(store_and_fwd_flag IN ('Y', 'N'), store_and_fwd_flag, coalesce(usual_flag, 'N')) AS store_and_fwd_flag,
        CASE WHEN congestion_surcharge = 2.5 THEN 2.5
             WHEN pulocationid + dolocationid IS NOT NULL AND bool_or(congestion_surcharge = 2.5) OVER route THEN 2.5
             ELSE 0 END::DOUBLE AS congestion_surcharge,
        CASE WHEN fleet = 'green' THEN 0 WHEN airport_fee IN (0, 1.75) THEN airport_fee
             WHEN pulocationid IN (132, 138) THEN 1.75 ELSE 0 END AS airport_fee
    ), struct_pack(trips.payment_type, trip_distance, fare_amount, total_amount) AS raw
    FROM trips LEFT JOIN usual_count USING (fleet, pulocationid) LEFT JOIN usual_flag USING (fleet)
    WINDOW route AS (PARTITION BY fleet, pulocationid, dolocationid)
), priced AS (
    SELECT * REPLACE (
        if(fare_amount < 0, abs(fare_amount), fare_amount) AS fare_amount,
        if(fare_amount < 0, abs(extra), extra) AS extra,
        if(fare_amount < 0, abs(mta_tax), mta_tax) AS mta_tax,
        if(fare_amount < 0, abs(tip_amount), tip_amount) AS tip_amount,
        if(fare_amount < 0, abs(tolls_amount), tolls_amount) AS tolls_amount,
        if(fare_amount < 0, abs(improvement_surcharge), improvement_surcharge) AS improvement_surcharge,
        if(fare_amount < 0, abs(total_amount), total_amount) AS total_amount
    ),
    abs(fare_amount) + abs(extra) + abs(mta_tax) + abs(tip_amount) + abs(tolls_amount)
        + abs(improvement_surcharge) + congestion_surcharge + airport_fee + total_amount AS imbalance,
    CASE WHEN fare_amount = 0 AND payment_type IS DISTINCT FROM 3 THEN 'zero_fare'
         WHEN fare_amount < 0 AND (abs(imbalance) < 0.005) IS NOT TRUE THEN 'negative_fare' END AS reason
    FROM filled
), measured AS (
    SELECT *, coalesce(trip_distance = 0 AND pulocationid <> dolocationid, false) AS unmeasured,
           median(trip_distance) FILTER (trip_distance > 0 AND reason IS NULL)
               OVER (PARTITION BY fleet, pulocationid, dolocationid) AS usual_distance
    FROM priced
)
SELECT measured.* EXCLUDE (ehail_fee, imbalance, unmeasured, usual_distance) REPLACE (
    if(unmeasured, usual_distance, trip_distance) AS trip_distance,
    coalesce(reason, CASE WHEN unmeasured AND usual_distance IS NULL THEN 'zero_distance' END) AS reason
), pickup.borough AS pu_borough, pickup.zone_name AS pu_zone, pickup.service_zone AS pu_service_zone,
dropoff.borough AS do_borough, dropoff.zone_name AS do_zone, dropoff.service_zone AS do_service_zone
FROM measured
LEFT JOIN ${taxi_zone_labels} pickup ON pickup.locationid = pulocationid
LEFT JOIN ${taxi_zone_labels} dropoff ON dropoff.locationid = dolocationid
