WITH cells AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, coalesce(payment_type, -1) AS payment_type,
           sum(paid) AS paid
    FROM ${yellow_zoned_trips} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
), grid AS (
    FROM (SELECT DISTINCT month_start FROM cells), (SELECT DISTINCT payment_type FROM cells)
), steps AS (
    SELECT month_start, payment_type, coalesce(paid, 0)::DECIMAL(18, 2) AS revenue,
           (revenue - lag(revenue, 1, 0) OVER (PARTITION BY payment_type ORDER BY month_start))::DECIMAL(18, 2) AS step
    FROM grid LEFT JOIN cells USING (month_start, payment_type)
)
SELECT *, (sum(step) OVER (ORDER BY month_start, payment_type))::DECIMAL(18, 2) AS balance,
       (sum(revenue) OVER (PARTITION BY month_start))::DECIMAL(18, 2) AS month_total
FROM steps
