WITH offsets(name, back) AS (
    VALUES ('now', INTERVAL 0 DAY), ('month', INTERVAL 1 MONTH), ('previous', INTERVAL 45 DAY), ('start', INTERVAL 274 DAY)
), charts AS (
    SELECT name, back, borough, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           coalesce(sum(base_passenger_fare::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS fares
    FROM fhv_trips LEFT JOIN taxi_zones ON locationid = pulocationid
    JOIN offsets ON pickup_datetime >= TIMESTAMP '2024-10-01 12:00' - back
                AND pickup_datetime < TIMESTAMP '2024-11-15 12:00' - back
    GROUP BY ALL
)
SELECT c.borough, c.pickup_date, c.trips, c.fares,
       max(e.trips) FILTER (e.name = 'month') AS trips_month, max(e.fares) FILTER (e.name = 'month') AS fares_month,
       max(e.trips) FILTER (e.name = 'previous') AS trips_previous,
       max(e.fares) FILTER (e.name = 'previous') AS fares_previous,
       max(e.trips) FILTER (e.name = 'start') AS trips_start, max(e.fares) FILTER (e.name = 'start') AS fares_start
FROM charts c JOIN charts e ON e.borough IS NOT DISTINCT FROM c.borough AND e.pickup_date = c.pickup_date - e.back
WHERE c.name = 'now' GROUP BY ALL
