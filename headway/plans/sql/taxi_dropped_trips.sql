WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip) AS copy_no FROM ${taxi_raw_trips} trip
)
SELECT fleet, if(copy_no > 1, 'duplicate', 'before_2024') AS reason, pickup_datetime, dropoff_datetime,
       pulocationid, dolocationid, payment_type, trip_distance, fare_amount, total_amount
FROM numbered WHERE copy_no > 1 OR (fleet = 'yellow' AND year(pickup_datetime) < 2024)
UNION ALL
SELECT fleet, reason, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, raw.*
FROM ${taxi_screened_trips} WHERE reason IS NOT NULL
UNION ALL
SELECT fleet, 'extreme', pickup_datetime, dropoff_datetime, pulocationid, dolocationid, raw.*
FROM ${taxi_featured_trips} WHERE NOT is_kept
