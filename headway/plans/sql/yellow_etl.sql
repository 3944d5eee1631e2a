SELECT * EXCLUDE (fleet, trip_type)
         RENAME (pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime)
FROM ${taxi_final_trips} WHERE fleet = 'yellow'
