SELECT * EXCLUDE (fleet, trip_type, raw, reason)
         RENAME (pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime)
FROM ${taxi_screened_trips} WHERE fleet = 'yellow' AND reason IS NULL
