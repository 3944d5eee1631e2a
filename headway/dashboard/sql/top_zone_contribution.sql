WITH cells AS (
    SELECT pulocationid, date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, sum(paid) AS paid
    FROM ${yellow_zoned_trips}
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND total_amount > 0 GROUP BY ALL
), zones AS (
    SELECT pulocationid FROM cells GROUP BY pulocationid ORDER BY sum(paid) DESC, pulocationid LIMIT 10
), grid AS (
    FROM zones, (SELECT DISTINCT month_start FROM cells JOIN zones USING (pulocationid))
)
SELECT pulocationid, month_start, coalesce(paid, 0)::DECIMAL(18, 2) AS revenue,
       revenue / sum(revenue) OVER (PARTITION BY month_start) AS month_share,
       revenue / sum(revenue) OVER (PARTITION BY pulocationid) AS zone_share
FROM grid LEFT JOIN cells USING (pulocationid, month_start)
