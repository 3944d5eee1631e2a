WITH days AS (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM fhv_trips WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT *, max(trips) OVER (series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS trips_1w,
       trips - trips_1w AS difference_1w,
       (round_even(10000 * difference_1w / trips_1w, 0)::BIGINT * 0.0001)::DECIMAL(18, 4) AS change_1w,
       (round_even(10000 * trips / trips_1w, 0)::BIGINT * 0.0001)::DECIMAL(18, 4) AS ratio_1w,
       max(trips) OVER (series RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING) AS trips_4w,
       trips - trips_4w AS difference_4w,
       (round_even(10000 * difference_4w / trips_4w, 0)::BIGINT * 0.0001)::DECIMAL(18, 4) AS change_4w,
       (round_even(10000 * trips / trips_4w, 0)::BIGINT * 0.0001)::DECIMAL(18, 4) AS ratio_4w
FROM days WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_date)
