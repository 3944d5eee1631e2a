WITH days AS (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date, date_trunc('week', pickup_datetime)::DATE AS week_start,
           coalesce(sum(base_passenger_fare::DECIMAL(18, 2)), 0) AS fares
    FROM fhv_trips WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT pulocationid, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM days GROUP BY pulocationid
)
SELECT pulocationid, week_start, count(fares) AS active_days, coalesce(sum(fares), 0)::DECIMAL(18, 2) AS weekly_sum,
       avg(fares::DOUBLE) AS weekly_mean, median(fares::DOUBLE) AS weekly_median
FROM weeks LEFT JOIN days USING (pulocationid, week_start) GROUP BY ALL
