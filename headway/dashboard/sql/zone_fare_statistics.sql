SELECT pulocationid, count(*) AS fares, count(nullif(fare, 0)) AS nonzero_fares,
       sum(fare::DECIMAL(18, 2))::DECIMAL(18, 2) AS fare_sum, avg(fare) AS fare_mean, min(fare) AS fare_min,
       max(fare) AS fare_max, median(fare) AS fare_median, quantile_cont(fare, 0.9) AS fare_p90,
       stddev_pop(fare) AS fare_std, var_pop(fare) AS fare_var,
       first(pickup_datetime ORDER BY fare, pickup_datetime NULLS LAST) AS cheapest_at,
       first(pickup_datetime ORDER BY fare DESC, pickup_datetime NULLS LAST) AS dearest_at
FROM (SELECT *, base_passenger_fare AS fare FROM fhv_trips)
WHERE pulocationid IS NOT NULL AND fare IS NOT NULL GROUP BY pulocationid
