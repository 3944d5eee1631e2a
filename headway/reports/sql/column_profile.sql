WITH numbers AS (
    SELECT 'yellow_trips' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
          FROM yellow_trips) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'green_trips', *
    FROM (SELECT COLUMNS(* EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
          FROM green_trips) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(x) AS value_count, count(DISTINCT x + 0) AS distinct_count, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers GROUP BY ALL
