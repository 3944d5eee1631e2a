WITH counts AS (
    SELECT borough, pickup_datetime::DATE AS pickup_date, count(*) AS found
    FROM fhv_trips JOIN taxi_zones ON locationid = pulocationid
    WHERE pickup_datetime IS NOT NULL AND trip_miles > 0 AND borough IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT borough, unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM counts GROUP BY borough
)
SELECT borough, pickup_date, coalesce(found, 0) AS trips, lag(trips, 7) OVER days AS trips_week_ago,
       trips - trips_week_ago AS week_difference, avg(trips) OVER (days ROWS 6 PRECEDING) AS rolling_mean,
       trips / nullif(sum(trips) OVER (PARTITION BY pickup_date), 0) AS day_share
FROM calendar LEFT JOIN counts USING (borough, pickup_date) WINDOW days AS (PARTITION BY borough ORDER BY pickup_date)
