SELECT pu_borough, pickup_hour, count(*) AS trips, count(*) FILTER (is_congestion) AS congested_trips,
       congested_trips / trips AS congested_share, avg(average_speed) AS mean_speed,
       avg(duration_min) AS mean_duration_min, rank() OVER (ORDER BY congested_share DESC)::INT AS congestion_rank
FROM ${taxi_final_trips} WHERE pu_borough IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY pu_borough, pickup_hour
