WITH prices AS (
    SELECT trip_distance_class, fare_per_mile AS x FROM ${fhv_timed_trips} WHERE x IS NOT NULL
), sorted AS (
    SELECT trip_distance_class, list(x ORDER BY x) AS xs, quantile_cont(x, [0.25, 0.5, 0.75]) AS linear
    FROM prices GROUP BY ALL
), rules AS (
    SELECT trip_distance_class, 'linear' AS quartile_rule, linear AS q FROM sorted
    UNION ALL
    SELECT trip_distance_class, 'midpoint',
           [(xs[1 + floor(p * (len(xs) - 1))::INT] + xs[1 + ceil(p * (len(xs) - 1))::INT]) / 2 FOR p IN [0.25, 0.5, 0.75]]
    FROM sorted
), boxes AS (
    SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high FROM rules
)
SELECT trip_distance_class, quartile_rule, count(*) AS trips, avg(x) AS mean_value,
       q[1] AS q1, q[2] AS median_value, q[3] AS q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x NOT BETWEEN low AND high) AS outliers
FROM prices JOIN boxes USING (trip_distance_class) GROUP BY ALL
