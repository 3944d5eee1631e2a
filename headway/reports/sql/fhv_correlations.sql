WITH measures AS (
    SELECT trip, unnest(['trip_miles', 'trip_time', 'average_speed', 'fare_per_mile', 'total_fare_components']) AS name,
           unnest([trip_miles, trip_time, average_speed, fare_per_mile, total_fare_components]) AS x
    FROM (SELECT *, row_number() OVER () AS trip FROM ${fhv_timed_trips})
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pairs, nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM measures a JOIN measures b USING (trip) GROUP BY ALL
