-- Each paid yellow trip, predicted by the lower median of its zone pair.
SELECT *, total_amount::DECIMAL(18, 2) AS actual,
       quantile_disc(actual, 0.5) OVER (PARTITION BY pulocationid, dolocationid) AS predicted,
       (actual - predicted)::DECIMAL(18, 2) AS error
FROM yellow_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND total_amount > 0
