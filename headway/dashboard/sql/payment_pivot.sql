SELECT if(grouping(borough) = 1, 'All', coalesce(borough, '<NULL>')) AS borough, grouping(zones.borough) = 1 AS is_margin,
       count(*) FILTER (payment_type = 1) AS card_trips, avg(tip_amount) FILTER (payment_type = 1) AS card_mean_tip,
       count(*) FILTER (payment_type = 2) AS cash_trips, avg(tip_amount) FILTER (payment_type = 2) AS cash_mean_tip,
       count(*) FILTER (payment_type NOT IN (1, 2)) AS other_trips,
       avg(tip_amount) FILTER (payment_type NOT IN (1, 2)) AS other_mean_tip,
       count(*) FILTER (payment_type IS NULL) AS missing_trips,
       avg(tip_amount) FILTER (payment_type IS NULL) AS missing_mean_tip,
       count(*) AS all_trips, avg(tip_amount) AS all_mean_tip
FROM green_trips LEFT JOIN taxi_zones zones ON locationid = pulocationid GROUP BY ROLLUP (zones.borough)
