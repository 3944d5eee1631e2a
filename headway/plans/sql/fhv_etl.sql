WITH labels AS (
    SELECT locationid, borough, zone_name, service_zone FROM taxi_zones WHERE locationid NOT IN (264, 265)
    UNION ALL VALUES (264, 'Unknown', 'Unknown', 'Unknown'), (265, 'Outside NYC', 'Outside NYC', 'Outside NYC')
), usual_wait AS (
    SELECT to_microseconds(median(micros::DOUBLE)::BIGINT)
    FROM (SELECT epoch_us(on_scene_datetime) - epoch_us(request_datetime) AS micros FROM fhv_trips)
    WHERE micros > 0 AND micros < 1800e6
), consistent AS (
    SELECT * EXCLUDE (originating_base_num),
           coalesce(tolls, 0) + coalesce(sales_tax, 0) + coalesce(bcf, 0) + coalesce(congestion_surcharge, 0)
               + coalesce(airport_fee, 0) AS fees,
           if(base_passenger_fare < 0, fees, base_passenger_fare) AS fare
    FROM fhv_trips
    WHERE abs(trip_time - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6) <= 300
)
SELECT consistent.* EXCLUDE (fees, fare) REPLACE (
           coalesce(on_scene_datetime, request_datetime + (FROM usual_wait)) AS on_scene_datetime,
           fare AS base_passenger_fare,
           if(driver_pay < 0, fare + tips, driver_pay) AS driver_pay
       ),
       pickup.borough AS pu_borough, pickup.zone_name AS pu_zone, pickup.service_zone AS pu_service_zone,
       dropoff.borough AS do_borough, dropoff.zone_name AS do_zone, dropoff.service_zone AS do_service_zone,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
       if(trip_time > 0, trip_miles / (trip_time / 3600), 0) AS average_speed,
       fare / nullif(trip_miles, 0) AS fare_per_mile,
       coalesce(fare, 0) + fees AS total_fare_components,
       hour(pickup_datetime)::INT AS pickup_hour, hour(dropoff_datetime)::INT AS dropoff_hour,
       if(shared_match_flag = 'Y', 'Shared', 'Solo') AS trip_category,
       (average_speed < 5) IS TRUE AS is_congested,
       CASE WHEN trip_miles > 7 THEN 'long' WHEN trip_miles > 2 THEN 'medium'
            WHEN trip_miles >= 0 THEN 'short' END AS trip_distance_class
FROM consistent
LEFT JOIN labels pickup ON pickup.locationid = pulocationid
LEFT JOIN labels dropoff ON dropoff.locationid = dolocationid
WHERE (trip_miles <= 0.05 AND fare > 0) IS NOT TRUE
