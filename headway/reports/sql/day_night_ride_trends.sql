WITH rides AS (
    SELECT fleet, pickup_datetime, dropoff_datetime, passenger_count FROM ${taxi_raw_trips}
    UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime, NULL FROM fhv_trips
), timed AS (
    SELECT *, date_trunc('month', pickup_datetime)::DATE AS month_start,
           if(hour(pickup_datetime) BETWEEN 7 AND 18, 'day', 'night') AS day_part,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60e6 AS minutes
    FROM rides WHERE dropoff_datetime > pickup_datetime
)
SELECT fleet, month_start, day_part, count(*) AS trips, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes,
       trips / sum(trips) OVER (PARTITION BY fleet, month_start) AS month_share, avg(passenger_count) AS mean_passengers
FROM timed GROUP BY fleet, month_start, day_part
