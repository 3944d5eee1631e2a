WITH trips AS (
    FROM ${fhv_timed_trips} WHERE fare_per_mile IS NOT NULL
), sorted AS (
    SELECT trip_distance_class, list(fare_per_mile ORDER BY fare_per_mile) AS xs FROM trips GROUP BY ALL
), whiskers AS (
    SELECT trip_distance_class, 'tukey' AS whisker_rule, [whisker_low, whisker_high] AS ends
    FROM ${fhv_fare_box_stats} WHERE quartile_rule = 'midpoint'
    UNION ALL
    SELECT trip_distance_class, p || '/' || (100 - p),
           [xs[1 + h // 100] + (xs[1 + (h + 99) // 100] - xs[1 + h // 100]) * (h % 100) / 100
            FOR h IN [p * (len(xs) - 1), (100 - p) * (len(xs) - 1)]]
    FROM sorted, (VALUES (2), (9)) levels(p)
)
SELECT trip_distance_class, whisker_rule, if(fare_per_mile < ends[1], 'low', 'high') AS side,
       if(side = 'low', ends[1], ends[2]) AS whisker, pickup_datetime, pulocationid, dolocationid, fare_per_mile
FROM trips JOIN whiskers USING (trip_distance_class) WHERE fare_per_mile NOT BETWEEN ends[1] AND ends[2]
