-- The raw trips of both fleets under common column names.
SELECT 'yellow' AS fleet, * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_trips
UNION ALL BY NAME
SELECT 'green' AS fleet, * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_trips
