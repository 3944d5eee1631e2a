SELECT fleet, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       duration_min, pickup_hour, pickup_dayofweek, pickup_month, dropoff_hour, is_weekend, average_speed,
       median_speed, is_congestion, fare_per_mile, fare_per_minute
FROM ${taxi_featured_trips}
