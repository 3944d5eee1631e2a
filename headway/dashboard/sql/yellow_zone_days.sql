SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(paid)::DECIMAL(18, 2) AS revenue
FROM ${yellow_zoned_trips} WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
