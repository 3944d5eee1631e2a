WITH zoned AS ${yellow_zoned_trips}, visible AS (
    SELECT 'admin' AS role_name, * FROM zoned
    UNION ALL SELECT 'district', * FROM zoned WHERE borough IN ('Marrowgate', 'Brenholt') AND vendorid = 2
    UNION ALL SELECT 'auditor', * FROM zoned WHERE payment_type IN (3, 4) AND total_amount > 0 AND trip_distance > 0
)
SELECT role_name, borough, count(*) AS trips, sum(paid)::DECIMAL(18, 2) AS revenue FROM visible GROUP BY ALL
