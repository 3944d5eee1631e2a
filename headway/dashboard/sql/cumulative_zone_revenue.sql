SELECT pulocationid, pickup_date, revenue, (sum(revenue) OVER days)::DECIMAL(18, 2) AS running_sum,
       min(revenue) OVER days AS running_min, max(revenue) OVER days AS running_max,
       (revenue - lag(revenue) OVER days)::DECIMAL(18, 2) AS change_from_previous,
       change_from_previous / nullif(abs(lag(revenue) OVER days), 0) AS relative_change,
       (revenue - lead(revenue) OVER days)::DECIMAL(18, 2) AS change_from_next
FROM ${yellow_zone_days} WINDOW days AS (PARTITION BY pulocationid ORDER BY pickup_date)
