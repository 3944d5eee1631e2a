SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(paid)::DECIMAL(18, 2) AS revenue
FROM ${yellow_zoned_trips} GROUP BY ALL
