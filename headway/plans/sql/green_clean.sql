SELECT * EXCLUDE (fleet, airport_fee, raw, reason)
         RENAME (pickup_datetime AS lpep_pickup_datetime, dropoff_datetime AS lpep_dropoff_datetime)
FROM ${taxi_screened_trips} WHERE fleet = 'green' AND reason IS NULL
