WITH trips AS ${taxi_final_trips}, measures AS (
    SELECT unnest(range(5)) AS place,
           unnest(['trip_distance', 'total_amount', 'duration_min', 'average_speed', 'median_speed']) AS name,
           unnest([trip_distance, total_amount, duration_min, average_speed, median_speed]) AS x
    FROM trips
), spreads AS (
    SELECT place, name, min(x) AS low, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, max(x) AS high
    FROM measures GROUP BY ALL
), chosen AS (
    SELECT list(name ORDER BY place) AS logged FROM spreads
    WHERE low < q1 - 1.5 * (q3 - q1) OR high > q3 + 1.5 * (q3 - q1)
)
SELECT fleet, pickup_datetime, vendorid, passenger_count,
       if('trip_distance' IN logged, ln(1 + trip_distance), trip_distance) AS trip_distance,
       if('duration_min' IN logged, ln(1 + duration_min), duration_min) AS duration_min,
       if('average_speed' IN logged, ln(1 + average_speed), average_speed) AS average_speed,
       pickup_hour, pickup_dayofweek, pickup_month, dropoff_hour,
       if('median_speed' IN logged, ln(1 + median_speed), median_speed) AS median_speed,
       CASE WHEN ratecodeid BETWEEN 1 AND 6 THEN ratecodeid - 1 WHEN ratecodeid = 99 THEN 6 END AS ratecode_index,
       pulocationid, dolocationid, payment_type, is_weekend, is_congestion,
       if('total_amount' IN logged, ln(1 + total_amount), total_amount) AS total_amount,
       coalesce(array_to_string(logged, ','), '') AS logged_columns
FROM trips, chosen
