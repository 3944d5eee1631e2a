SELECT *, coalesce(total_amount::DECIMAL(18, 2), 0) AS paid
FROM yellow_trips LEFT JOIN (SELECT * EXCLUDE (zone_shape) FROM taxi_zones) ON locationid = pulocationid
