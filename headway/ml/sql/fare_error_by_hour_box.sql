WITH errors AS (
    SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, error::DOUBLE AS x FROM ${route_median_scores}
), boxes AS (
    SELECT pickup_hour, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM errors GROUP BY pickup_hour
)
SELECT pickup_hour, count(*) AS value_count, avg(x) AS mean_value, q1, median_value, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x NOT BETWEEN low AND high) AS outliers
FROM errors JOIN boxes USING (pickup_hour) GROUP BY ALL
