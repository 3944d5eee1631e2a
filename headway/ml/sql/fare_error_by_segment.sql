WITH segments AS (
    SELECT error::DOUBLE AS error, unnest(['hour', 'weekday', 'minutes', 'miles']) AS dimension,
           unnest([hour(tpep_pickup_datetime), isodow(tpep_pickup_datetime) - 1,
                   list_max([edge FOR edge IN [0, 15, 30, 45, 60, 90]
                             IF edge * 60 < epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)]),
                   list_max([edge FOR edge IN [0, 1, 2, 3, 5, 8, 10, 15, 20] IF edge < trip_distance])])::INT AS segment
    FROM ${route_median_scores}
)
SELECT dimension, segment, count(*) AS trips, avg(abs(error)) AS mae, stddev_pop(abs(error)) AS error_std,
       avg(error) AS bias
FROM segments WHERE segment IS NOT NULL GROUP BY ALL
