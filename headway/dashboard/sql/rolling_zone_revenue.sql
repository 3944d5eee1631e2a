SELECT pulocationid, pickup_date, revenue, (sum(revenue) OVER week)::DECIMAL(18, 2) AS rolling_sum,
       min(revenue) OVER week AS rolling_min, max(revenue) OVER week AS rolling_max,
       median(revenue) OVER week AS rolling_median, avg(revenue) OVER week AS rolling_mean,
       quantile_cont(revenue::DOUBLE, 0.25) OVER week AS rolling_q1, stddev_samp(revenue) OVER week AS rolling_std
FROM ${yellow_zone_days}
WINDOW week AS (PARTITION BY pulocationid ORDER BY pickup_date ROWS 6 PRECEDING)
QUALIFY count(*) OVER week = 7
