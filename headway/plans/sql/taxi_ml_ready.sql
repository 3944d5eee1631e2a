WITH trips AS ${taxi_final_trips}, measures AS (
    SELECT fleet, unnest(range(9)) AS place,
           unnest(['trip_distance', 'fare_amount', 'extra', 'tip_amount', 'tolls_amount', 'total_amount',
                   'duration_min', 'average_speed', 'median_speed']) AS name,
           unnest([trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount,
                   duration_min, average_speed, median_speed]) AS x
    FROM trips
), spreads AS (
    SELECT fleet, place, name, min(x) AS low, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, max(x) AS high
    FROM measures GROUP BY ALL
), chosen AS (
    SELECT fleet, list(name ORDER BY place) AS logged FROM spreads
    WHERE low < q1 - 1.5 * (q3 - q1) OR high > q3 + 1.5 * (q3 - q1) GROUP BY fleet
)
SELECT fleet, pickup_datetime, pulocationid, dolocationid,
       if('trip_distance' IN logged, ln(1 + trip_distance), trip_distance) AS trip_distance,
       if('fare_amount' IN logged, ln(1 + fare_amount), fare_amount) AS fare_amount,
       if('extra' IN logged, ln(1 + extra), extra) AS extra,
       if('tip_amount' IN logged, ln(1 + if(tip_amount > -1, tip_amount, NULL)), tip_amount) AS tip_amount,
       if('tolls_amount' IN logged, ln(1 + if(tolls_amount > -1, tolls_amount, NULL)), tolls_amount) AS tolls_amount,
       if('total_amount' IN logged, ln(1 + total_amount), total_amount) AS total_amount,
       if('duration_min' IN logged, ln(1 + duration_min), duration_min) AS duration_min,
       if('average_speed' IN logged, ln(1 + average_speed), average_speed) AS average_speed,
       if('median_speed' IN logged, ln(1 + median_speed), median_speed) AS median_speed,
       coalesce(array_to_string(logged, ','), '') AS logged_columns
FROM trips LEFT JOIN chosen USING (fleet)
