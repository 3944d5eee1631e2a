WITH ranges(time_range, first_day, day_after) AS (
    VALUES ('last_90_days', DATE '2024-08-17', DATE '2024-11-15'), ('next_2_weeks', '2024-11-15', '2024-11-29'),
           ('previous_month', '2024-10-01', '2024-11-01'), ('current_quarter', '2024-10-01', '2025-01-01')
)
SELECT time_range, borough, count(*) AS trips, count(DISTINCT dolocationid) AS dropoff_zones,
       avg(trip_miles) AS mean_miles, min(trip_miles) AS min_miles, max(trip_miles) AS max_miles,
       sum(tips::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_tips
FROM fhv_trips JOIN taxi_zones ON locationid = pulocationid
JOIN ranges ON pickup_datetime >= first_day AND pickup_datetime < day_after
WHERE hvfhs_license_num IN ('HV0003', 'HV0005') AND trip_miles >= 1 AND tips IS NOT NULL AND wav_request_flag <> 'Y'
  AND zone_name NOT ILIKE '%airport%'
GROUP BY time_range, borough HAVING trips >= 2
