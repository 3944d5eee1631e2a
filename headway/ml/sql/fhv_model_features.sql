SELECT floor(epoch(pickup_datetime))::BIGINT AS pickup_unix, pulocationid, dolocationid, trip_miles, trip_time,
       base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
       average_speed, fare_per_mile, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag,
       wav_match_flag, company, pu_zone, do_zone, trip_category, trip_distance_class,
       isodow(pickup_datetime)::INT - 1 AS pickup_day, pickup_day >= 5 AS is_weekend,
       CASE WHEN pickup_hour < 7 THEN 'Night' WHEN pickup_hour < 13 THEN 'Morning'
            WHEN pickup_hour < 19 THEN 'Afternoon' ELSE 'Evening' END AS pickup_bucket,
       pu_zone || '_' || do_zone AS zone_pair,
       base_passenger_fare / (driver_pay + 0.000001) AS fare_to_pay_ratio,
       (epoch_us(pickup_datetime) - epoch_us(on_scene_datetime)) / 1e6 AS time_to_pickup
FROM (
    FROM ${fhv_etl}
    WHERE COLUMNS(* EXCLUDE (request_datetime, pu_borough, do_borough, pu_service_zone, do_service_zone)) IS NOT NULL
)
WHERE isfinite(fare_to_pay_ratio) AND fare_per_mile > 0 AND fare_per_mile < 50 AND average_speed > 0 AND average_speed < 80
