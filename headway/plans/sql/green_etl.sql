SELECT * EXCLUDE (fleet, airport_fee)
         RENAME (pickup_datetime AS lpep_pickup_datetime, dropoff_datetime AS lpep_dropoff_datetime)
FROM ${taxi_final_trips} WHERE fleet = 'green'
