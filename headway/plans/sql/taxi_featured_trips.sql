-- Each cleaned trip with its features, and whether it survives the trimming.
WITH paced AS (
    SELECT * EXCLUDE (reason),
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60 AS duration_min,
           hour(pickup_datetime)::INT AS pickup_hour, isodow(pickup_datetime)::INT - 1 AS pickup_dayofweek,
           month(pickup_datetime)::INT AS pickup_month, hour(dropoff_datetime)::INT AS dropoff_hour,
           coalesce(isodow(pickup_datetime) > 5, false) AS is_weekend,
           if(trip_distance > 0 AND duration_min > 0, trip_distance / (duration_min / 60), 0) AS average_speed
    FROM ${taxi_screened_trips} WHERE reason IS NULL
), usual AS (
    SELECT fleet, pulocationid, pickup_hour, median(average_speed) AS median_speed FROM paced GROUP BY ALL
)
SELECT paced.*, median_speed,
       (average_speed < 5 OR average_speed < median_speed * 0.5) IS TRUE AND average_speed <= 70 AS is_congestion,
       if(trip_distance > 0, fare_amount / trip_distance, 0) AS fare_per_mile,
       if(duration_min > 0, fare_amount / duration_min, 0) AS fare_per_minute,
       (duration_min BETWEEN 0.1 AND quantile_cont(duration_min, 0.99) OVER (PARTITION BY fleet)
        AND trip_distance BETWEEN 0.01 AND quantile_cont(trip_distance, 0.99) OVER (PARTITION BY fleet)
        AND fare_amount BETWEEN 1 AND quantile_cont(fare_amount, 0.99) OVER (PARTITION BY fleet)
        AND total_amount >= 0 AND average_speed <= 70) IS TRUE AS is_kept
FROM paced LEFT JOIN usual USING (fleet, pulocationid, pickup_hour)
